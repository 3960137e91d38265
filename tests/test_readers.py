"""Tests for the three raw file readers and the TSV directories. The malformed lines are synthetic."""

import random
import re

import pytest

from reelvotes.operators.rejects import rejected_lines
from reelvotes.operators.reports import latest_catalogue
from reelvotes.schemas import BASE_TABLE_SCHEMAS, parse_column_types
from reelvotes.session import session_settings
from reelvotes.sources.dataset import Dataset
from reelvotes.sources.delimited import (
    FIELD_FORMATS,
    scan_delimited,
    parse_delimited_lines,
    with_parsed_fields,
)
from reelvotes.sources.lines import read_lines
from reelvotes.sources.patterns import (
    LINE_PATTERNS,
    line_matches_sql,
    scan_table,
    typed_columns_sql,
)
from tests.compare import assert_same_rows, collect_rows

REJECTED = None

# Each case is an input line followed by the expected rows from the lenient, strict and split readers.
PARSE_CASES = {
    "movies": [
        (
            "2::Beta: Two::Heist",
            REJECTED,
            (2, "Beta: Two", "Heist"),
            (2, "Beta: Two", "Heist"),
        ),
        (
            "3::Café::Satire",
            (3, "Café", "Satire"),
            (3, "Café", "Satire"),
            (3, "Café", "Satire"),
        ),
        ("7::No Genre::", REJECTED, (7, "No Genre", ""), (7, "No Genre", "")),
        ("8::A::B::Heist", (8, "A", "B::Heist"), (8, "A::B", "Heist"), (8, "A", "B")),
        ("9::A:::B", (9, "A", ":B"), (9, "A:", "B"), (9, "A", ":B")),
        ("", REJECTED, REJECTED, REJECTED),
    ],
    "users": [
        (
            "1::F::1::10::01234",
            (1, "F", 1, 10, "01234"),
            (1, "F", 1, 10, "01234"),
            (1, "F", 1, 10, "01234"),
        ),
        ("2::M::25::1::5-1", (2, "M", 25, 1, "5-1"), REJECTED, (2, "M", 25, 1, "5-1")),
        ("6::X::-9::x::1", (6, "X", -9, None, "1"), REJECTED, (6, "X", -9, None, "1")),
    ],
    "ratings": [
        ("007::3::4::5", (7, 3, 4, 5), (7, 3, 4, 5), (7, 3, 4.0, 5)),
        ("1::3::4", REJECTED, REJECTED, (1, 3, 4.0, None)),
        ("1::3::4::5::6", REJECTED, REJECTED, (1, 3, 4.0, 5)),
        ("1::3::bad::5", (1, 3, None, 5), REJECTED, REJECTED),
        ("+1::3::4::-5", (1, 3, 4, -5), REJECTED, REJECTED),
        ("1:: 3::4.5::5", (1, None, None, 5), REJECTED, (1, 3, 4.5, 5)),
        (
            "1::3::2147483648::5",
            (1, 3, None, 5),
            (1, 3, None, 5),
            (1, 3, 2147483648.0, 5),
        ),
    ],
}


@pytest.mark.parametrize("source", PARSE_CASES)
def test_readers_differ_as_documented(spark, tmp_path, source):
    lines, lenient_rows, strict_rows, split_rows = zip(*PARSE_CASES[source])
    path = tmp_path / "raw.dat"
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("latin-1"))
    for profile, rows in [("lenient", lenient_rows), ("strict", strict_rows)]:
        df = scan_table(spark, str(path), source, profile)
        assert_same_rows(df, [row or (None,) * len(df.columns) for row in rows])
    assert_same_rows(scan_delimited(spark, str(path), source), filter(None, split_rows))


def generate_fuzzed_lines(source):
    rng, lines = random.Random(source), set()
    while len(lines) < 5000:
        line = rng.choice(PARSE_CASES[source])[0]
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(line))
            fragment = rng.choice([*":: \t.-+09Mx\x01\x85", "::", "", "9" * 9])
            line = line[:position] + fragment + line[position + rng.randint(0, 1) :]
        lines.add(line)
    return sorted(lines)


@pytest.mark.parametrize("profile", LINE_PATTERNS)
@pytest.mark.parametrize("source", PARSE_CASES)
def test_regex_readers_match_python_on_fuzzed_lines(spark, source, profile):
    column_types = list(parse_column_types(BASE_TABLE_SCHEMAS[source]).values())

    def parse_field(field, data_type):
        if data_type == "string":
            return field
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(field)
            if re.fullmatch("[+-]?[0-9]+", field) and -limit <= int(field) < limit
            else None
        )

    expected = []
    for line in generate_fuzzed_lines(source):
        match = re.fullmatch(LINE_PATTERNS[profile][source], line, re.DOTALL)
        expected.append(
            (
                line,
                *(
                    map(parse_field, match.groups(), column_types)
                    if match
                    else [None] * len(column_types)
                ),
            )
        )
    lines_df = spark.createDataFrame([row[:1] for row in expected], "line string")
    assert_same_rows(
        lines_df.selectExpr("line", *typed_columns_sql(source, profile)), expected
    )


@pytest.mark.parametrize("source", PARSE_CASES)
def test_split_reader_matches_python_on_fuzzed_lines(spark, source):
    def parse_field(field, number_format):
        if field is None or number_format is None:
            return field
        convert = float if number_format.data_type == "double" else int
        return (
            convert(field)
            if re.fullmatch(number_format.pattern, field.strip(" \t"))
            else None
        )

    expected = []
    for line in generate_fuzzed_lines(source):
        fields = line.strip(" \t").split("::")
        expected.append(
            (
                line,
                len(fields),
                *map(parse_field, fields + [None] * 5, FIELD_FORMATS[source].values()),
            )
        )
    assert_same_rows(
        with_parsed_fields(
            spark.createDataFrame([row[:1] for row in expected], "line string"), source
        ),
        expected,
    )


@pytest.mark.parametrize("source", PARSE_CASES)
def test_accepted_and_rejected_counts_sum_to_input_count(spark, odd_dir, source):
    lines_df = Dataset(spark, odd_dir).lines(source)
    accepted_counts = {
        profile: lines_df.filter(line_matches_sql(source, profile)).count()
        for profile in ("lenient", "strict")
    }
    accepted_counts["split"] = parse_delimited_lines(lines_df, source).count()
    rejected_counts = dict(
        collect_rows(rejected_lines(lines_df, source).groupBy("profile").count())
    )
    assert {
        accepted_counts[profile] + rejected_counts[profile]
        for profile in accepted_counts
    } == {lines_df.count()}


def test_staged_text_preserves_lines_and_catalogue_order(spark, odd_dir, tmp_path):
    data = Dataset(spark, odd_dir)
    paths = data.stage_text(str(tmp_path))
    for source, path in paths.items():
        assert_same_rows(
            read_lines(spark, path, source).select("line"),
            collect_rows(data.lines(source).select("line")),
        )
    staged_df = read_lines(spark, paths["movies"], "movies")
    assert_same_rows(
        latest_catalogue(staged_df),
        collect_rows(latest_catalogue(data.lines("movies"))),
    )


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path):
    (tmp_path / "part-9").write_text("".join(f"{number}\n" for number in range(300)))
    (tmp_path / "part-10").write_text(
        "".join(f"{number}\n" for number in range(300, 1000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = collect_rows(
            read_lines(spark, str(tmp_path), "users").orderBy("line_no").select("line")
        )
    assert lines == [(str(number),) for number in range(1000)]
