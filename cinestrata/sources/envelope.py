"""Parse response bodies from Arrow batches inside Spark tasks.

Spark's JSON functions are not lossless: they accept trailing text after the closing brace and
normalize values (``7.50`` becomes ``7.5``), while the bronze layer must preserve the source data.
This module is pickled by value for the executors, so it imports nothing else from this package.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa

OK = "ok"
EMPTY = "empty"
HTTP_ERROR = "http_error"
NOT_JSON = "not_json"
NO_RESULT = "no_result"
USABLE = (OK, EMPTY)

# Responses decoded per slice, balancing bulk conversion against memory usage.
_SLICE_ROWS = 128
# Errors Arrow raises for a value that is neither a string nor a number, or is invalid Unicode.
_NOT_PLAIN_TEXT = (pa.ArrowException, UnicodeError)
_PUNCTUATION = re.compile(r"[ \t\r\n,:]*")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]')
# Nesting depth of a field value: envelope, result array, record.
_FIELD_DEPTH = 3
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def read_verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each response's id, verdict and record count, plus its body if it is unusable."""
    for batch in batches:
        outcomes = [
            (verdict, len(records)) for verdict, records, *_ in _decode(batch, str)
        ]
        yield _build_verdict_batch(batch, outcomes)


def read_records(
    keys: Sequence[str], fields: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Like ``read_verdicts``, but add ``items``: each record's values for ``keys`` as strings.

    ``members`` holds the name, JSON type and value of each top-level member except ``result``,
    regardless of the verdict.
    """
    member_type = pa.struct(
        dict.fromkeys(("member_name", "json_type", "member_value"), pa.string())
    )
    source_type = pa.list_(pa.struct([(key, pa.string()) for key in keys]))
    target_type = pa.list_(pa.struct([(field, pa.string()) for field in fields]))

    def ensure_arrow_compatible(records: list[dict], body: str) -> list[dict]:
        try:
            pa.scalar(records, source_type)
        except _NOT_PLAIN_TEXT:
            return _parse_records_verbatim(body)
        return records

    for batch in _slice_batches(batches):
        verdicts, results, bodies, documents = zip(*_decode(batch, str))
        try:
            items = pa.array(results, source_type)
        except _NOT_PLAIN_TEXT:
            items = pa.array(map(ensure_arrow_compatible, results, bodies), source_type)
        verdict_batch = _build_verdict_batch(
            batch, list(zip(verdicts, map(len, results)))
        )
        members = pa.array(
            map(_extract_envelope_members, bodies, documents), pa.list_(member_type)
        )
        batch_with_items = verdict_batch.append_column("items", items.view(target_type))
        yield batch_with_items.append_column("members", members)


def read_key_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``read_verdicts``, but add ``seen``: the record count per key and JSON type."""
    entry_type = pa.struct(
        [("json_key", pa.string()), ("json_type", pa.string()), ("n", pa.int64())]
    )
    for batch in batches:
        outcomes, key_type_counts = [], []
        for verdict, records, *_ in _decode(batch, float):
            outcomes.append((verdict, len(records)))
            key_type_counts.append(_count_key_types(records))
        yield _build_verdict_batch(batch, outcomes).append_column(
            "seen", pa.array(key_type_counts, pa.list_(entry_type))
        )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _decode(
    batch: pa.RecordBatch, number_type: type
) -> Iterator[tuple[str, list[dict], str, Any]]:
    """Yield (verdict, records, body, document) per response, parsing numbers as ``number_type``."""
    decoder = json.JSONDecoder(
        parse_int=number_type,
        parse_float=number_type,
        parse_constant=_reject_non_json_constant,
    )
    for status_code, body_scalar in zip(
        batch["status_code"].to_pylist(), batch["body"]
    ):
        body = body_scalar.as_py() or ""
        try:
            document = _parse_with_depth_fallback(decoder.decode, body)
            outcome = _classify_document(document)
        except ValueError:
            document, outcome = None, (NOT_JSON, [])
        if status_code is None or status_code >= 400:
            outcome = HTTP_ERROR, []
        yield *outcome, body, document


def _parse_with_depth_fallback(parse: Callable[[str], Any], body: str) -> Any:
    try:
        return parse(body)
    except RecursionError:
        return parse(_mask_nested_values(body))


def _extract_envelope_members(
    body: str, document: Any
) -> list[tuple[str, str, str | None]]:
    """Return the name, JSON type and value of each top-level member except ``result``.

    Booleans and nulls have only one JSON representation. Other values require reparsing the body.
    """
    if not isinstance(document, dict):
        return []
    members, spans = [], None
    for name, value in document.items():
        if name == "result":
            continue
        json_type = _JSON_TYPES[type(value)]
        if isinstance(value, bool):
            value = json.dumps(value)
        elif value is not None:
            spans = spans or _parse_with_depth_fallback(
                lambda text: _parse_object_members(text, text.index("{")), body
            )
            raw_value = body[slice(*spans[name][1])]
            is_string = raw_value.startswith('"')
            json_type = (
                "number" if json_type == "string" and not is_string else json_type
            )
            value = _sanitize_surrogates(value) if is_string else raw_value
        members.append((_sanitize_surrogates(name), json_type, value))
    return members


def _classify_document(document: Any) -> tuple[str, list[dict]]:
    result = document.get("result") if isinstance(document, dict) else None
    if not isinstance(result, list) or not all(
        isinstance(item, dict) for item in result
    ):
        return NO_RESULT, []
    return (OK if result else EMPTY), result


def _build_verdict_batch(
    batch: pa.RecordBatch, outcomes: list[tuple[str, int]]
) -> pa.RecordBatch:
    unusable_indices = [
        None if verdict in USABLE else index
        for index, (verdict, _) in enumerate(outcomes)
    ]
    record_counts = [
        count if verdict in USABLE else None for verdict, count in outcomes
    ]
    return pa.record_batch(
        {
            "response_id": batch["response_id"],
            "status_code": batch["status_code"],
            "body": batch["body"].take(pa.array(unusable_indices, pa.int64())),
            "verdict": pa.array([verdict for verdict, _ in outcomes], pa.string()),
            "records": pa.array(record_counts, pa.int32()),
        }
    )


def _count_key_types(records: list[dict]) -> list[tuple[str, str, int]]:
    counts: Counter[tuple[str, type]] = Counter()
    for record in records:
        counts.update(zip(record, map(type, record.values())))
    return [
        (_sanitize_surrogates(key), _JSON_TYPES[value_type], n)
        for (key, value_type), n in counts.items()
    ]


def _parse_records_verbatim(body: str) -> list[dict[str, str | None]]:
    """Parse the records of a usable body, keeping booleans, arrays and objects as raw JSON text."""
    masked_body = _mask_nested_values(body)
    start, _ = _parse_object_members(masked_body, masked_body.index("{"))["result"][1]
    return [
        {
            key: (
                _sanitize_surrogates(value)
                if isinstance(value, str)
                else body[begin:end]
            )
            for key, (value, (begin, end)) in _parse_object_members(
                masked_body, record_start
            ).items()
            if value is not None
        }
        for _, (record_start, _) in _iter_child_values(masked_body, start)
    ]


def _mask_nested_values(body: str) -> str:
    """Replace the contents of array and object fields with spaces, preserving character offsets.

    Nested values are validated one at a time, innermost first, so no depth can overflow the stack.
    """
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_non_json_constant
    )
    stack: list[tuple[int, list[str]]] = [(0, [])]
    offset = 0
    for token in _STRING_OR_BRACKET.finditer(body):
        if token[0] in "[{":
            stack[-1][1].append(body[offset : token.start()])
            offset = token.start()
            stack.append((offset, []))
        elif token[0] in "]}" and len(stack) > 1:
            start, fragments = stack.pop()
            text = "".join(fragments) + body[offset : token.end()]
            offset = token.end()
            if len(stack) > _FIELD_DEPTH:
                decoder.decode(text)
                is_field = len(stack) == _FIELD_DEPTH + 1
                text = text[0].ljust(offset - start - 1 if is_field else 1) + text[-1]
            stack[-1][1].append(text)
    if len(stack) > 1:
        raise ValueError("an array or object is never closed")
    return "".join(stack[0][1]) + body[offset:]


def _parse_object_members(
    text: str, start: int
) -> dict[str, tuple[Any, tuple[int, int]]]:
    children = list(_iter_child_values(text, start))
    return {key: value for (key, _), value in zip(children[::2], children[1::2])}


def _iter_child_values(text: str, start: int) -> Iterator[tuple[Any, tuple[int, int]]]:
    """Yield (value, span) for each direct child of the valid JSON array or object at ``start``."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    offset = _PUNCTUATION.match(text, start + 1).end()
    while text[offset] not in "]}":
        value, end = decoder.raw_decode(text, offset)
        yield value, (offset, end)
        offset = _PUNCTUATION.match(text, end).end()


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return _LONE_SURROGATE.sub("�", text)


def _reject_non_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
