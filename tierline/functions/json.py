"""Column expressions over delivered JSON, built from Spark built-ins only.

`from_json` into STRING fields keeps strings verbatim and returns objects and
arrays as their JSON text, but it rewrites numbers and does not tell a string
from an object of the same text. Numbers, and the strings of the members that
are read, are therefore marked before parsing. No part of a delivery is parsed
into a size-limited type, and repeated member names are accepted.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a delivery can never load, in the order they are checked.
NULL_BATCH_ID = "null_batch_id"
NON_POSITIVE_BATCH_ID = "non_positive_batch_id"
NULL_JSON = "null_json"
MALFORMED_JSON = "malformed_json"
BAD_BATCH_DATA = "bad_batch_data"
BAD_ELEMENT = "bad_element"

_INTEGER_TEXT = r"^-?[0-9]+\z"

# A number outside strings, after whatever comes before it.
_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# A member's string, after whatever comes before it.
_MEMBER_STRING = r'\G((?:[^":]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|:(?!\s*+"))*+:\s*+")([^"\\]*+(?:\\.[^"\\]*+)*+")'
# Characters that occur in no text. They mark numbers (on both sides) and strings (at the start).
_DIGITS, _STRING = "\ufdd0", "\ufdd1"
# Any option keeps the optimizer from parsing once for every field that is read.
_OPTIONS = {"mode": "PERMISSIVE", "maxStringLen": str(2**31 - 1)}


def _marked(json_text: Column, members: list[str]) -> Column:
    """The JSON text with numbers made marked strings, and a mark on the strings of `members`."""
    names = "|".join(map(re.escape, members))
    strings = F.regexp_replace(json_text, F.lit(rf'(?<!\\)("(?:{names})"\s*:\s*")'), F.lit(f"$1{_STRING}"))
    return F.regexp_replace(strings, F.lit(_NUMBER), F.lit(f'$1"{_DIGITS}$2{_DIGITS}"'))


def _as_delivered(text: Column) -> Column:
    """The JSON text of a marked object or array, without the marks and the quotes around numbers."""
    for mark, plain in ((f'"{_DIGITS}', ""), (f'{_DIGITS}"', ""), (_STRING, "")):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def _is_string(text: Column) -> Column:
    return text.startswith(_STRING)


def scalar(text: Column) -> Column:
    """A marked member's string, or the JSON text of its number or boolean; NULL for objects and arrays."""
    return F.when(_is_string(text), F.substr(text, F.lit(2))).when(
        ~text.startswith("{") & ~text.startswith("["), F.replace(text, F.lit(_DIGITS), F.lit(""))
    )


ENVELOPE = (
    "struct<batch_id: string, source_system: string, "
    "batch_data: array<struct<entity_id: string, entity_type: string, entity: string>>>"
)


def parse_delivery(json_text: Column) -> Column:
    """The delivery's ENVELOPE with marked texts; NULL when the text is not one JSON object.

    `from_json` accepts trailing text after a complete value, so the text must
    also be the only element when it is put into an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    marked = _marked(json_text, ["batch_id", "source_system", "entity_type", "entity"])
    return F.when(alone & json_text.rlike(r"^\s*\{"), F.from_json(marked, ENVELOPE, _OPTIONS))


def source_system(json_text: Column) -> Column:
    """The delivery's top-level string member of that name, verbatim; NULL without one and for malformed text."""
    text = parse_delivery(json_text).getField("source_system")
    return F.when(_is_string(text), scalar(text))


def delivery_reason(batch_id: Column, json_text: Column, doc: Column) -> Column:
    """First reason a delivery can never load, or NULL when it is valid.

    `doc` is `parse_delivery(json_text)`. A delivery is valid when its text is
    one JSON object whose `batch_data` is absent, null or an array of objects.
    Only a delivery without such an array is parsed again, to say why.
    """
    data = doc.getField("batch_data")
    read_as = lambda kind: F.from_json(json_text, f"struct<batch_data: {kind}>", _OPTIONS).getField("batch_data")
    return (
        F.when(batch_id.isNull(), F.lit(NULL_BATCH_ID))
        .when(batch_id <= 0, F.lit(NON_POSITIVE_BATCH_ID))
        .when(json_text.isNull(), F.lit(NULL_JSON))
        .when(doc.isNull(), F.lit(MALFORMED_JSON))
        .when(F.exists(data, lambda e: e.isNull()), F.lit(BAD_ELEMENT))
        .when(data.isNull() & read_as("array<string>").isNotNull(), F.lit(BAD_ELEMENT))
        .when(data.isNull() & read_as("string").isNotNull(), F.lit(BAD_BATCH_DATA))
    )


def delivery_is_valid(json_text: Column, doc: Column) -> Column:
    """Validity of the document alone, whatever the batch id."""
    return delivery_reason(F.lit(1), json_text, doc).isNull()


def has_member(json_text: Column, member: str) -> Column:
    """Whether a JSON object has the member, null or not."""
    return F.array_contains(F.json_object_keys(json_text), member)


def batch_data_state(json_text: Column, doc: Column) -> Column:
    """'absent', 'null', 'empty' or 'elements' for a valid delivery's batch_data."""
    size = F.size(doc.getField("batch_data"))
    return (
        F.when(size > 0, "elements")
        .when(size == 0, "empty")
        .when(has_member(json_text, "batch_data"), "null")
        .otherwise("absent")
    )


def delivery_elements(doc: Column) -> Column:
    """Array of per-element structs for a valid delivery (empty when it has none).

    Each struct holds `entity_id` (a JSON integer or numeric string, else
    NULL), `entity_type` (a JSON string verbatim, else NULL) and
    `entity_json_data` (the entity object's JSON text with the delivered digits,
    NULL unless an object).
    """
    def element(e: Column) -> Column:
        body = e.getField("entity")
        return F.struct(*_id_and_type(e), F.when(body.startswith("{"), _as_delivered(body)).alias("entity_json_data"))

    return F.coalesce(F.transform(doc.getField("batch_data"), element), F.array())


def _id_and_type(e: Column) -> tuple[Column, Column]:
    """An element's `entity_id` and `entity_type` from its marked members."""
    id_text, kind = scalar(e.getField("entity_id")), e.getField("entity_type")
    return (
        F.when(id_text.rlike(_INTEGER_TEXT), id_text.try_cast("bigint")).alias("entity_id"),
        F.when(_is_string(kind), scalar(kind)).alias("entity_type"),
    )


def delivery_members(json_text: Column) -> Column:
    """Array of (member, value, elements) of a valid delivery's top-level members, for `delivery_text`.

    `value` is marked text. `elements` is NULL but for arrays named
    `batch_data`, of which it holds the `text`, `entity_id` and `entity_type`
    of each element.
    """
    # Parsed in a step of its own, as each use inside a lambda is evaluated anew.
    def parsed(text: Column) -> Column:
        return F.struct(text.alias("text"), F.from_json(text, "struct<entity_id: string, entity_type: string>", _OPTIONS).alias("keys"))

    def member(m: Column) -> Column:
        listed = F.when((m["key"] == "batch_data") & m["value"].startswith("["), F.from_json(m["value"], "array<string>", _OPTIONS))
        elements = F.transform(F.transform(listed, parsed), lambda e: F.struct(e["text"], *_id_and_type(e["keys"])))
        return F.struct(m["key"].alias("member"), m["value"].alias("value"), elements.alias("elements"))

    return F.transform(_marked_members(json_text), member)


def delivery_text(members: Column) -> Column:
    """The JSON text of a document from its `delivery_members`, with the delivered digits and order."""
    def text(m: Column) -> Column:
        value = m["value"]
        return (
            F.when(m["elements"].isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(m["elements"], lambda e: _as_delivered(e["text"])), ","), F.lit("]")))
            .when(value.isNull(), "null").when(_is_string(value), _quoted(scalar(value)))
            .otherwise(F.coalesce(scalar(value), _as_delivered(value)))
        )

    return F.concat(F.lit("{"), F.array_join(F.transform(members, lambda m: F.concat(_quoted(m["member"]), F.lit(":"), text(m))), ","), F.lit("}"))


def _quoted(text: Column) -> Column:
    """`text` as a JSON string."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def envelope_id(doc: Column) -> Column:
    """The envelope's batch id when it is a JSON integer."""
    text = doc.getField("batch_id")
    return F.when(text.startswith(_DIGITS) & scalar(text).rlike(_INTEGER_TEXT), scalar(text).try_cast("bigint"))


def envelope_id_text(json_text: Column, doc: Column) -> Column:
    """The JSON text of the envelope's batch id; strings keep their quotes, and an absent member gives NULL."""
    text = doc.getField("batch_id")
    return (
        F.when(_is_string(text), _quoted(scalar(text)))
        .when(text.isNotNull(), F.coalesce(scalar(text), _as_delivered(text)))
        .when(has_member(json_text, "batch_id"), "null")
    )


def scalar_texts(body: Column, members: tuple[str, ...] | list[str]) -> Column:
    """Struct of the scalar JSON text of each member of `body`; `a.b` is member b of the object a.

    Strings come back verbatim, numbers and booleans as their JSON text with
    their digits. Absent, null, object and array members give NULL, and so
    does a NULL body.
    """
    paths = {m: m.split(".") for m in members}
    tree: dict = {}
    for path in paths.values():
        reduce(lambda node, name: node.setdefault(name, {}), path, tree)
    texts = F.from_json(_marked(body, [path[-1] for path in paths.values()]), _struct_of(tree), _OPTIONS)
    return F.struct(*[scalar(reduce(Column.getField, path, texts)).alias(m) for m, path in paths.items()])


def _struct_of(tree: dict) -> str:
    """The schema of nested objects whose innermost members are text."""
    return "struct<" + ", ".join(f"`{name}`: {_struct_of(below) if below else 'string'}" for name, below in tree.items()) + ">"


def strict_int(text: Column) -> Column:
    """`text` as a 32-bit integer when it is an optional minus and digits in range."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def int_error(text: Column) -> Column:
    """Why `text` cannot be a 32-bit integer: NULL, 'not_integer' or 'out_of_range'."""
    return (
        F.when(text.isNull(), F.lit(None))
        .when(~text.rlike(_INTEGER_TEXT), F.lit("not_integer"))
        .when(text.try_cast("int").isNull(), F.lit("out_of_range"))
    )


def _marked_members(body: Column) -> Column:
    """Entries (key, value) of a JSON object's top-level members, with strings and numbers marked; repeated members stay."""
    strings = F.regexp_replace(body, F.lit(_MEMBER_STRING), F.lit(f"$1{_STRING}$2"))
    marked = F.regexp_replace(strings, F.lit(_NUMBER), F.lit(f'$1"{_DIGITS}$2{_DIGITS}"'))
    return F.map_entries(F.from_json(marked, "map<string,string>", _OPTIONS))


def member_texts(body: Column) -> Column:
    """Array of (member, text) of the top-level members that are strings, numbers or booleans."""
    texts = F.transform(_marked_members(body), lambda e: F.struct(e["key"].alias("member"), scalar(e["value"]).alias("text")))
    return F.filter(texts, lambda e: e["text"].isNotNull())


def member_kinds(body: Column) -> Column:
    """Array of the different (member, kind) of the top-level members of a JSON object body.

    Kinds are 'string', 'integer' (a number without fraction or exponent),
    'decimal' (any other number), 'boolean', 'null', 'object' and 'array'.
    A body may repeat a member; each kind that it has then counts.
    """
    def kind(v: Column) -> Column:
        return (
            F.when(v.isNull(), "null").when(_is_string(v), "string").when(v.startswith("{"), "object").when(v.startswith("["), "array")
            .when(~v.startswith(_DIGITS), "boolean").when(scalar(v).rlike(_INTEGER_TEXT), "integer").otherwise("decimal")
        )

    return F.array_distinct(F.transform(_marked_members(body), lambda e: F.struct(e["key"].alias("member"), kind(e["value"]).alias("kind"))))
