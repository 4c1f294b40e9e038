import json
from datetime import datetime

import pytest

from tests.builders import make_df, make_raw_line, to_sorted_tuples
from trunkline.sources.delimited import fill_defaults, parse_records, read_lines
from trunkline.sources.layout import (
    ENRICHMENT_FIELDS,
    SWITCH_RECORD,
    LayoutError,
    RecordLayout,
)


def parse_and_collect(spark, raw_lines, layout=SWITCH_RECORD):
    lines_df = make_df(spark, "number int, raw_line string", enumerate(raw_lines))
    return (
        parse_records(lines_df, layout)
        .orderBy("number")
        .drop("number", "raw_line")
        .collect()
    )


def test_bundled_layout_has_expected_fields_and_positions():
    assert len(SWITCH_RECORD.fields) == 162
    assert (
        tuple(field.name for field in SWITCH_RECORD.kept_fields()) == ENRICHMENT_FIELDS
    )
    positions = [field.position for field in SWITCH_RECORD.kept_fields()]
    assert positions == [
        7,
        9,
        10,
        11,
        12,
        20,
        21,
        29,
        32,
        34,
        36,
        40,
        41,
        49,
        51,
        53,
        72,
        132,
        137,
    ]


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "i_tg_id",
            {
                "+5": 5,
                "-007": -7,
                "2147483647": 2**31 - 1,
                "2147483648": 0,
                " 5": 0,
                "5\r": 0,
                "5.0": 0,
            },
        ),
        (
            "call_duration_cust",
            {
                "12.5": 12.5,
                "-3": -3.0,
                "1e3": 0.0,
                ".5": 0.0,
                "5.": 0.0,
                "NaN": 0.0,
                "": 0.0,
            },
        ),
        ("cpn", {"": "0", " ": " ", '"x': '"x'}),
        ("cn", {"": None, "é": "é"}),
        (
            "i_iam_t",
            {
                "2024-03-10+02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-11-04+06:00:27.5": datetime(2024, 11, 4, 6, 0, 27, 500_000),
                "2024-02-29+23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
                "2023-02-29+00:00:00": None,
                "2024-11-04+24:00:00": None,
                "2024-11-04+06:00:27.1234567": None,
                "2024-11-04 06:00:27": None,
            },
        ),
    ],
)
def test_fields_are_parsed_strictly_with_fallback_to_defaults(spark, field, cases):
    rows = parse_and_collect(
        spark, [make_raw_line(**{field: raw_value}) for raw_value in cases]
    )
    assert [row[field] for row in rows] == list(cases.values())
    assert {row.e_tg_id for row in rows} == {500}


def test_truncated_and_null_lines_parse_to_nulls_and_defaults(spark):
    null_row, empty_row, truncated_row = parse_and_collect(
        spark, [None, "", ";;;;;;S;;3105550100"]
    )
    assert null_row == empty_row
    assert (null_row.call_status, null_row.dn, null_row.e_tg_id, null_row.i_iam_t) == (
        None,
        "0",
        0,
        None,
    )
    assert (truncated_row.call_status, truncated_row.cpn, truncated_row.dn) == (
        "S",
        "3105550100",
        "0",
    )


def test_schema_file_delimiter_and_selected_fields_are_configurable(spark, tmp_path):
    schema_file = tmp_path / "layout.json"
    fields = [
        {"name": "Ignored", "type": "STRING", "format": ""},
        {"name": "Seen", "type": "TIMESTAMP", "format": "dd/MM/yyyy HH:mm:ss.S"},
        {"name": "Count", "type": "LONG", "format": "", "nullVal": 0},
        {"name": "Note", "type": "STRING", "format": "", "nullVal": "it's empty"},
    ]
    schema_file.write_text(json.dumps(fields))
    layout = RecordLayout.load(
        str(schema_file), delimiter="|", kept=["Note", "Seen", "Count"]
    )
    rows = parse_and_collect(
        spark,
        ["a|10/03/2024 02:30:00.25|9999999999|x;y|surplus", "a|31/02/2024 00:00:00||"],
        layout,
    )
    assert rows == [
        (datetime(2024, 3, 10, 2, 30, 0, 250_000), 9_999_999_999, "x;y"),
        (None, 0, "it's empty"),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (None, "cannot read"),
        ("name,type\na,int", "cannot read"),
        ("name,type,time_format,default\na,money,,", "unknown type"),
        ("name,type,time_format,default\na,timestamp,,", "no time format"),
        ("name,type,time_format,default\nb,int,,", "no field a"),
    ],
)
def test_invalid_schema_file_raises_layout_error(tmp_path, content, complaint):
    schema_file = tmp_path / "layout.csv"
    if content:
        schema_file.write_text(content)
    with pytest.raises(LayoutError, match=complaint):
        RecordLayout.load(str(schema_file), kept=["a"])


def test_fill_defaults_applies_to_typed_records(spark):
    records_df = fill_defaults(make_df(spark, "call_records", [{"cdr_seq": 1}]))
    assert to_sorted_tuples(
        records_df, "cpn", "cn", "i_tg_id", "e_rel_cause", "call_duration_cust"
    ) == [("0", None, 0, 0, 0.0)]


def test_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / "records.txt").write_bytes(b"a\rb\n\nc")
    assert to_sorted_tuples(read_lines(spark, str(tmp_path))) == [
        ("",),
        ("a\rb",),
        ("c",),
    ]
