"""Test response body parsing with synthetic payloads, many deliberately malformed."""

import pytest

from cinestrata.operators.reshape import flatten
from cinestrata.quality.responses import detect_schema_drift, validate_responses
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.sources import responses
from tests.comparing import assert_rows

DEEP = '[{"]":' * 20_000 + "1" + "}]" * 20_000

VALIDATION_CASES = [
    (200, ' \n{"result": [{}]}\r\n', "ok"),
    (399, '{"result": 1, "result": [{}]}', "ok"),
    (200, '{"res\\u0075lt": []}', "empty"),
    (400, '{"result": [{}]}', "http_error"),
    (None, None, "http_error"),
    (200, None, "not_json"),
    (200, "", "not_json"),
    (200, '{"result": [{}]} trailing', "not_json"),
    (200, '{"result": []}{"result": []}', "not_json"),
    (200, '{"result": [{}, {"rank"', "not_json"),
    (200, '{"result": [{},]}', "not_json"),
    (200, "{'result': []}", "not_json"),
    (200, '{"result": [{"rank": NaN}]}', "not_json"),
    (200, '{"result": [{"rank": 007}]}', "not_json"),
    (200, '{"result": [{"Overview": "raw\nbreak"}]}', "not_json"),
    (200, "[" * 100_000, "not_json"),
    (200, f'{{"result": [{{"x": {DEEP}}}]}}', "ok"),
    (200, f'{{"result": [{{"x": {DEEP.replace("1", "1,")}}}]}}', "not_json"),
    (200, DEEP, "no_result"),
    (200, "null", "no_result"),
    (200, '[{"result": []}]', "no_result"),
    (200, '{"Result": []}', "no_result"),
    (200, '{"result": "[]"}', "no_result"),
    (200, '{"result": [{}, null]}', "no_result"),
]


def make_responses_df(spark, *bodies):
    data = ((response_id, 200, body) for response_id, body in enumerate(bodies))
    return create_small_dataframe(
        spark, data, "response_id bigint, status_code int, body string"
    )


def extract_payloads(df, renamed_keys=None):
    return flatten(
        responses.explode_records(responses.with_records(df, renamed_keys)), "payload"
    )


def test_classifies_responses_and_quarantines_invalid_ones(spark, warehouse):
    cases = [(response_id, *case) for response_id, case in enumerate(VALIDATION_CASES)]
    schema = "response_id bigint, status_code int, body string, wanted string"
    df = create_small_dataframe(spark, cases, schema)
    assert_rows(
        validate_responses(warehouse, df).select("response_id", "verdict"),
        ((response_id, verdict) for response_id, _, _, verdict in cases),
    )
    invalid_cases = (case for case in cases if case[-1] not in ("ok", "empty"))
    assert_rows(warehouse.quarantined("bad_responses"), invalid_cases)


def test_preserves_raw_json_values(spark):
    raw_values = [
        "7.50",
        "1E2",
        "-0",
        "9" * 5000,
        "true",
        '[1.0, "a]" ]',
        '{ "b":{"c": null}}',
        DEEP,
    ]
    template = '{"x": "{", "result": [{}, {"Gross": 1, "Gross" : VALUE }]}'
    bodies = [template.replace("VALUE", value) for value in raw_values]
    result = extract_payloads(make_responses_df(spark, *bodies)).filter(
        "item_index = 1"
    )
    assert_rows(result.select("response_id", "gross"), enumerate(raw_values))


def test_strings_are_unescaped_and_keys_match_exactly(spark):
    body = r"""{"result": [
        {"Series_Title": "a\"\né🎬", "Genre": "", "RANK": 1, "Director": null},
        {"Series_Title": "half \ud83c", "rank": "2", "Extra": [1]}
    ]}"""
    assert_rows(
        extract_payloads(make_responses_df(spark, body)).select(
            "series_title", "genre", "list_rank", "director"
        ),
        [('a"\né🎬', "", None, None), ("half �", None, "2", None)],
    )


def test_supports_renamed_source_keys(spark):
    df = make_responses_df(spark, '{"result": [{"Score": 7.5, "User_Rating": 1}]}')
    assert_rows(
        extract_payloads(df, {"User_Rating": "Score"}).select("user_rating"), [("7.5",)]
    )
    with pytest.raises(ValueError, match="Rating"):
        extract_payloads(df, {"Rating": "Score"})


def test_schema_drift_reports_types_and_missing_keys(spark):
    df = make_responses_df(
        spark,
        '{"result": [{"rank": "1", "rank": 1, "New": []}, {"rank": "1"}]}',
        '{"result": [{"rank": null, "New": {}}, {"New": false}, {"rank": 2.5}]}',
    )
    assert_rows(
        detect_schema_drift(df).filter("json_key IN ('rank', 'New')"),
        [
            ("rank", "number", True, 2, 0, 1),
            ("rank", "string", True, 1, 0, 0),
            ("rank", "null", True, 1, 1, 1),
            ("rank", "absent", True, 1, 1, 1),
            ("New", "array", False, 1, 0, 0),
            ("New", "object", False, 1, 1, 1),
            ("New", "boolean", False, 1, 1, 1),
        ],
    )


def test_reads_json_files_in_path_order(spark, tmp_path):
    for name in ("b", "a", "c"):
        (tmp_path / f"{name}.json").write_text(
            f'{{"result": [\n{{"Series_Title": "{name}"}}\n]}}'
        )
    result = extract_payloads(responses.read_json_files(spark, str(tmp_path)))
    assert_rows(result.select("response_id", "series_title"), enumerate("abc", 1))


def test_preserves_extra_top_level_fields(spark):
    body = '{"n": 1, "n": 7.50, "s": "7.5\\n", "r\\u0065sult": 3, "": null, "b": false, "d": DEEP}'
    parsed_df = responses.with_records(
        make_responses_df(spark, body.replace("DEEP", DEEP), "[1]", '{"cut": 1')
    )
    assert_rows(
        parsed_df.selectExpr("inline(members)"),
        [
            ("n", "number", "7.50"),
            ("s", "string", "7.5\n"),
            ("", "null", None),
            ("b", "boolean", "false"),
            ("d", "array", DEEP),
        ],
    )
