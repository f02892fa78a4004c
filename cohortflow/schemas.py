"""Table schemas and related constants for the clinical data model."""

# Dimension of a patient's sparse feature vector.
FEATURE_WIDTH = 3190

# Number of readings per EEG recording, and the class names in label order.
SIGNAL_LENGTH = 178
SIGNAL_CLASSES = ("Seizure", "TumorArea", "HealthyArea", "EyesClosed", "EyesOpen")

EVENTS = (
    "patient_id bigint, event_id string, event_description string, event_date date, "
    "event_value double"
)
DEATHS = "patient_id bigint, death_date date, death_label int"
FEATURE_MAP = "idx bigint, event_id string"
CODE_MAP = "icd_root string, idx bigint"
LINEAR_WEIGHTS = "model_id bigint, idx bigint, weight double"
NETWORK_WEIGHTS = (
    "network string, epoch_no int, tensor string, dims array<int>, cells array<float>"
)

TABLES = {
    "patient_events": f"{EVENTS}, loaded_at timestamp_ntz",
    "mortality_events": DEATHS,
    "event_feature_map": FEATURE_MAP,
    "landing_lines": (
        "line_id bigint, file_name string, feed string, arrived_at timestamp_ntz, line_text string"
    ),
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, admission_type string, "
        "data_split string"
    ),
    "diagnoses_icd": (
        "row_id bigint, hadm_id bigint, seq_num int, icd9_code string, data_split string"
    ),
    "subject_outcomes": "row_id bigint, subject_id bigint, mortality int, data_split string",
    "icd_code_map": CODE_MAP,
    "eeg_segments": "segment_id bigint, readings array<float>, y int, data_split string",
    "svmlight_lines": "patient_id bigint, data_split string, line_text string",
    "linear_weights": LINEAR_WEIGHTS,
    "network_weights": NETWORK_WEIGHTS,
}
