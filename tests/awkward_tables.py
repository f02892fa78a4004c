"""Small test tables in which nearly every row is an edge case.

All patients, codes and malformed lines are synthetic.
"""

from datetime import date, datetime
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortflow.schemas import TABLES

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}
LARGE_INT = 2**62

EVENTS = [
    (1, "DIAG1", "2001 days before", date(2009, 12, 31), 1.0),
    (1, "DIAG1", "2000 days before", date(2010, 1, 1), 1.0),
    (1, "DRUG1", "on the index date", date(2015, 6, 24), 3.0),
    (1, "LAB1", 'a, "quoted" \\ text\\', date(2015, 6, 24), 7.5),
    (1, "LAB1", "a day late", date(2015, 6, 25), 9.0),
    (1, "LAB1", "after death", date(2016, 1, 1), inf),
    *[(2, "DIAG1", "repeated", date(2014, 3, 1), 1.0)] * 128,
    *[(2, "LAB1", None, date(2014, 3, 2), nan)] * 2,
    (2, "DRUG1", "", date(2014, 3, 5), 1.0),
    (2, "DRUG2", "negative throughout", date(2014, 3, 5), -4.0),
    (2, "LAB1", "sets the index date", date(2014, 3, 10), None),
    (3, "DRUG2", "two\nlines", date(2013, 5, 1), -2.0),
    (3, "DRUG1", "zero", date(2013, 5, 1), 0.0),
    (3, "DRUG1", "zero", date(2013, 5, 1), -0.0),
    (3, "PROC1", "mapped, but no category", date(2013, 5, 3), 1.0),
    *[
        (3, code, "odd code", date(2013, 5, 3), 1.0)
        for code in (
            "DIAG10",
            "DIAG2",
            "diag1",
            " LAB1",
            "LAB1 ",
            "ＬＡＢ1",
            "😀",
            "",
            'LAB"a,b',
        )
    ],
    (4, "DIAG1", "follows the index date", date(2012, 2, 1), 1.0),
    (6, "DIAG1", "dead without a date", date(2012, 2, 1), 1.0),
    (7, "DIAG1", "never dated", None, 1.0),
    (8, None, "never coded", date(2020, 2, 29), -inf),
    (9, "DRUG3", "only a zero maximum", date(2020, 1, 1), 0.0),
    (-5, "LAB1", "negative id", date(2020, 1, 1), 2.0),
    (LARGE_INT + 1, "DRUG1", "large id", date(2020, 1, 1), -1e-9),
    (None, "DIAG1", "nobody", date(2020, 1, 1), 1.0),
    (None, None, None, None, None),
]

DEATHS = [
    (1, date(2015, 9, 1), 1),
    (1, date(2015, 7, 24), 0),
    (1, None, 1),
    *[(4, date(2012, 2, 10), None)] * 2,
    (5, date(2011, 1, 31), 1),
    (6, None, 1),
    (None, date(2000, 1, 1), 1),
]

FEATURE_MAP = list(
    enumerate(["DIAG1", "DRUG1", "LAB1", "DRUG2", "DRUG3", "PROC1", "LAB9"], 1)
)

EVENT_LINES = [
    "patient_id,event_id,event_description,timestamp,value",
    "2,DIAG1,moves the window,2021-01-01,1.0",
    '"3","LAB1","a, ""b"" \\","2013-05-02","2.5e-1"',
    '10,""," ",,',
    '10,LAB1,"""",2024-02-29,+.5',
    "000000000000000011,DRUG1,ünï\\,0001-01-01,5.",
    f'12,LAB1,"{"x,""y" * 5000}",2025-01-01,-0',
    "",
    " ",
    '3,LAB1,"open quote,2025-01-01,1',
    '3,LAB1,in"side,2025-01-01,1',
    '3,LAB1,"closed"early,2025-01-01,1',
    "3,LAB1,short,2025-01-01",
    "3,LAB1,long,2025-01-01,1,",
    *(
        f"{bad_id},LAB1,x,2025-01-01,1"
        for bad_id in ("", " 3", "-3", "3.0", "３", "1" * 19)
    ),
    *(
        f"3,LAB1,x,{bad_date},1"
        for bad_date in ("2023-02-29", "2025-1-01", "2025-01-01 ", "0000-01-01")
    ),
    *(
        f"3,LAB1,x,2025-01-01,{bad_value}"
        for bad_value in ("nan", "1e999", "1d", " 1", "0x1p3", ".", "1\n")
    ),
]
DEATH_LINES = [
    "patient_id,timestamp,label",
    "1,2015-07-01,1",
    "4,2013-01-01,1",
    '"6","2012-03-15",""',
    "5,,0",
    "9,,",
    "20,2025-01-01,000000007",
    "21,2025-01-01,1.0",
    "21,2025-01-01,1234567890",
    "21,2025-13-01,1",
    "21,2025-01-01",
]
DELIVERIES = [
    ("b.csv", "events", datetime(2025, 1, 8, 23, 59, 59, 999999), EVENT_LINES),
    ("a_resent.csv", "events", datetime(2025, 1, 9), EVENT_LINES),
    ("reordered.csv", "events", datetime(2025, 1, 9), EVENT_LINES[::-1]),
    ("header_only.csv", "events", datetime(2025, 1, 10), EVENT_LINES[:1]),
    ("b.csv", "mortality", datetime(2025, 1, 8), DEATH_LINES),
    (
        "earlier.csv",
        "mortality",
        datetime(2025, 1, 9),
        ["20,2024-12-01,1", "1,2015-07-10,1"],
    ),
    ("other.csv", "billing", datetime(2025, 1, 9), DEATH_LINES),
]

ADMISSIONS = [
    (10, 1, datetime(2020, 2, 1), "URGENT", "train"),
    (11, 1, datetime(2020, 1, 1, 0, 0, 0, 2), None, "train"),
    (12, 1, datetime(2020, 1, 1, 0, 0, 0, 1), "A, B", "train"),
    (9, 1, None, None, "train"),
    (15, 2, datetime(2020, 1, 1), None, "train"),
    (14, 2, datetime(2020, 1, 1), None, "train"),
    (16, 3, None, None, "train"),
    (20, 1, datetime(2020, 3, 1), None, "test"),
    (21, LARGE_INT, datetime(2020, 3, 1), None, "test"),
    (30, 4, datetime(2020, 3, 1), None, "validation"),
    (40, 5, datetime(2020, 3, 1), None, "other site"),
]
_CODES = [
    (10, "train", ["4019", "E8790", "4011"]),
    (
        11,
        "train",
        ["V3001", None, "0389", "", "v3001", " 038", "É8123", "1", "03.8", "𝐀1234"],
    ),
    (9, "train", [None]),
    (14, "train", ["0389"]),
    (15, "train", ["4019", "4019"]),
    (16, "test", ["4019"]),
    (99, "train", ["9999"]),
    (20, "test", ["25000"]),
    (21, "test", ["E8791", "7777", "0380"]),
    (30, "validation", ["V3002"]),
]
OUTCOMES = [
    (2, 1, 0, "train"),
    (1, 1, 1, "train"),
    (3, 2, 0, "train"),
    (4, 3, None, "train"),
    (5, 3, 1, "train"),
    (6, 4, 2, "validation"),
    (7, LARGE_INT, 1, "test"),
    (8, 77, 1, "test"),
    (9, 77, 0, "test"),
]
CODE_MAP = [("038", 0), ("V30", 1), ("401", 2), ("E879", 3), ("555", 4)]

SAMPLE_LINES = [
    "1 0:1.0 5:0.5",
    "0 1:0.0078125 3189:2.5e-1",
    " \t1.0\t5:1  0:-0.5\x0b5:0.25\r\n",
    "0",
    "1 ",
    "-0 2:0 1:-1e-9",
    "1e0 00000000000000000000005:+.5",
    "0 7:123456789012.345678",
    "1 0:1.0 5:0.5",
    "0 0:1.0 5:0.5",
    "0 " + " ".join(f"{idx % 1500}:0.125" for idx in range(3000, 0, -1)),
    *(
        "",
        "  ",
        "2 1:1",
        "-1 1:1",
        "1:1 2:1",
        "yes 1:1",
        "1 3190:1",
        "1 -1:1",
        "1 1:",
        "1 1",
    ),
    *(
        "1 1:nan",
        "1 1:0,5",
        "1 1:1e999",
        "1 1:1:1",
        "1 1:1\xa02:1",
        f"1 {'9' * 25}:1",
        "1 ５:1",
    ),
]
LINEAR_WEIGHTS = [
    *[(0, 0, 2.0), (0, 1, -1.0), (0, 5, -0.25), (0, 7, 1.0), (0, 3189, 0.5)],
    *[(1, 0, -1.0), (1, 7, -3.0), (3, 5, 4.0), (7, 9, 0.0)],
]


def _dense_shapes(layer, *shape):
    return {f"{layer}.weight": shape, f"{layer}.bias": shape[:1]}


def _gate_shapes(layer, gate_size, input_size):
    shapes = {
        "w_ih": (gate_size, input_size),
        "w_hh": (gate_size, 16),
        "b_ih": (gate_size,),
        "b_hh": (gate_size,),
    }
    return {f"{layer}.{param}": shape for param, shape in shapes.items()}


NETWORK_SHAPES = {
    "mlp": {f"bn.{param}": (178,) for param in ("mean", "var", "weight", "bias")}
    | _dense_shapes("fc1", 89, 178)
    | _dense_shapes("fc2", 16, 89)
    | _dense_shapes("out", 5, 16),
    "cnn": _dense_shapes("conv1", 6, 1, 5)
    | _dense_shapes("conv2", 16, 6, 5)
    | _dense_shapes("conv3", 32, 16, 5)
    | _dense_shapes("fc1", 128, 576)
    | _dense_shapes("out", 5, 128),
    "lstm": _gate_shapes("lstm1", 64, 1)
    | _gate_shapes("lstm2", 64, 16)
    | _dense_shapes("out", 5, 16),
    "gru": _dense_shapes("fc1", 32, len(CODE_MAP))
    | _gate_shapes("gru", 48, 32)
    | _dense_shapes("out", 2, 16),
}


def _segments(rng):
    signal = rng.normal(0, 3, 178).tolist()
    invalid_signals = [
        None,
        [],
        signal[:-1],
        [*signal, 1.0],
        *([*signal[1:], x] for x in (None, nan, inf, -inf)),
    ]
    recordings = [(rng.normal(0, 3, 178).tolist(), n % 4 + 1) for n in range(24)]
    recordings += [([0.0] * 178, 1), ([2048.0] * 178, 2), (signal, 3), (signal, 3)]
    recordings += [(signal, y) for y in (None, 0, 6)] + [
        (readings, 1) for readings in invalid_signals
    ]
    return [
        (n, *row, ("train", "validation", "test")[n % 3])
        for n, row in enumerate(recordings)
    ]


def _generate_network_weights():
    checkpoints = [
        ("mlp", 0),
        ("mlp", 3),
        ("mlp", 4),
        ("cnn", 7),
        ("lstm", 2),
        ("gru", 1),
    ]
    for network, epoch_no in checkpoints:
        rng = np.random.default_rng(min(epoch_no, 3))
        for tensor, shape in NETWORK_SHAPES[network].items():
            values = rng.normal(0, 0.3, shape).ravel()
            yield network, epoch_no, tensor, shape, (
                abs(values) if tensor == "bn.var" else values
            )


def write_table(folder, table_name, rows):
    """Write rows to Parquet using the schema of the given clinical table."""
    fields = [field.split() for field in TABLES[table_name].split(", ")]
    schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in fields])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{table_name}.parquet"
    )


def write_edge_case_tables(folder):
    """Write all twelve tables and return the folder's path."""
    lines = [
        (*file_metadata, line)
        for *file_metadata, file_lines in DELIVERIES
        for line in file_lines
    ]
    diagnoses = [
        (hadm_id, None, code, split)
        for hadm_id, split, codes in _CODES
        for code in codes
    ]
    samples = [(split, line) for split in ("train", "test") for line in SAMPLE_LINES]
    samples += [
        ("validation", "1 0:1"),
        ("validation", "oops"),
        ("zone b+/2%", "0 5:1"),
    ]
    rows_by_table = {
        "patient_events": [
            (*row, datetime(2024, 1, 1 + n % 9)) for n, row in enumerate(EVENTS)
        ],
        "mortality_events": DEATHS,
        "event_feature_map": FEATURE_MAP,
        "landing_lines": [(n * n, *line) for n, line in enumerate(lines)],
        "admissions": ADMISSIONS,
        "diagnoses_icd": [(n, *diagnosis) for n, diagnosis in enumerate(diagnoses)],
        "subject_outcomes": OUTCOMES,
        "icd_code_map": CODE_MAP,
        "eeg_segments": _segments(np.random.default_rng(0)),
        "svmlight_lines": [
            (LARGE_INT + n, *sample) for n, sample in enumerate(samples)
        ],
        "linear_weights": LINEAR_WEIGHTS,
        "network_weights": list(_generate_network_weights()),
    }
    for table_name, rows in rows_by_table.items():
        write_table(folder, table_name, rows[::-1])
    return str(folder)
