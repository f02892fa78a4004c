"""Fuzz the line parsers against pure Python references using randomly corrupted synthetic lines."""

import math
import random
import string
from collections import defaultdict
from datetime import date

from cohortflow.sources.deliveries import parse_feed
from cohortflow.sources.svmlight import parse_svmlight
from cohortflow.sources.tables import from_records
from tests.support import collect_sorted_rows


def generate_corrupted_lines(seed_lines, alphabet, count=20_000):
    rng = random.Random(0)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        yield line


def require(condition):
    if not condition:
        raise ValueError


def parse_int(text):
    require(set(text) <= set(string.digits))
    return int(text)


def parse_float(text):
    require(set(text) <= set(string.digits + "+-.eE") and math.isfinite(float(text)))
    return float(text)


def sample(line):
    label, *pairs = (token.decode() for token in line.encode().split())
    require(parse_float(label) in (0, 1))
    values_by_idx = defaultdict(list)
    for idx, value in (pair.split(":") for pair in pairs):
        values_by_idx[parse_int(idx)].append(parse_float(value))
    idxs = sorted(values_by_idx)
    require(all(idx < 3190 for idx in idxs))
    return int(parse_float(label)), idxs, [sum(values_by_idx[idx]) for idx in idxs]


def parse_fields(line):
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        else:
            require((char == '"') == (state == "closed"))
            fields[-1] += char
            state = "plain" if state in ("start", "plain") else "quoted"
    require(state != "quoted")
    return fields


def event(line):
    patient_id, code, description, date_str, value = parse_fields(line)
    require(
        len(patient_id) <= 18
        and (not date_str or date.fromisoformat(date_str).isoformat() == date_str)
    )
    return (
        parse_int(patient_id),
        code or None,
        description or None,
        date.fromisoformat(date_str) if date_str else None,
        parse_float(value) if value else None,
    )


def parse_valid_lines(parser, lines):
    rows = []
    for line_id, line in enumerate(lines):
        try:
            rows.append((line_id, *parser(line)))
        except ValueError:
            continue
    assert 0.2 < len(rows) / len(lines) < 0.8
    return rows


def create_lines_df(spark, lines):
    return from_records(spark, enumerate(lines), "line_id bigint, line_text string")


def test_svmlight_parser_matches_reference(spark):
    seed_lines = ["1 0:1 318:.5", "0.0 7:2.5e-1 3:-4 7:2", " 1\t", "0 3189:1e30"]
    lines = list(
        generate_corrupted_lines(seed_lines, "019 :.-+eEd\t\r\x0b\x00\x1c\x85\xa0１")
    )
    assert collect_sorted_rows(
        parse_svmlight(create_lines_df(spark, lines)).accepted
    ) == parse_valid_lines(sample, lines)


def test_event_parser_matches_reference(spark):
    seed_lines = [
        "12,A,x,2024-02-29,1.5",
        '"3","","a,""b""","1999-12-31","2e3"',
        "4,,,,",
        '5,"""",,,',
    ]
    lines = list(
        generate_corrupted_lines(seed_lines, '0139,,"" \\.-+eT\n\r\x00é\u2028')
    )
    parsed = parse_feed(
        create_lines_df(spark, lines).selectExpr("*", "'events' AS feed"), "events"
    )
    assert collect_sorted_rows(parsed.accepted.drop("feed")) == parse_valid_lines(
        event, lines
    )
