"""JSON record handling as Spark column expressions.

A record value is accepted as a document when it is exactly one JSON object,
white space around it allowed. Everything here is built from Spark's
built-in JSON parser (``from_json``) and string functions, so it runs
JVM-side inside whole-stage code generation:

* ``from_json`` stops after the first complete value and ignores what
  follows, so a separate exact check rejects trailing characters: string
  literals are collapsed, and the bracket depth of what remains must first
  return to zero at the last bracket, with nothing after it.
* The parsed object is a ``map<string, variant>``: it keeps the top-level
  field order and every value's JSON type. A name that repeats keeps the
  position of its first appearance and its last value.
* ``from_json`` re-prints numbers (``0.30`` becomes ``0.3``), so the text of
  a number field is recovered from the raw value when it denotes the same
  number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space, the only characters allowed around a value.
JSON_WS = "[ \\t\\n\\r]"

# One JSON string literal; possessive quantifiers keep Java's regex engine
# linear on values of a megabyte or more.
STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# A string literal, a bracket, or what stands between them.
TOKEN = "(" + STRING_LITERAL + r'|[\[\]{}]|[^"\[\]{}]++)'

# One complete JSON scalar: string, number, true, false or null.
SCALAR = (
    r'^(?:"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
    r"|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    r"|true|false|null)\z"
)

# A JSON number as it may be written after a field name.
NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# Strict JSON: no single quotes, no NaN/Infinity, no comments, no leading
# zeros, no unquoted names or control characters.
PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

DOC_TYPE = "map<string,variant>"

# Reasons a value is not one JSON object, in the order they are tested.
NULL_VALUE = "null_value"
EMPTY = "empty"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def strip_json_ws(value: Column) -> Column:
    """The value without JSON white space at either end."""
    bare = value.startswith("{") & value.endswith("}")
    return F.when(bare, value).otherwise(F.trim(value, F.lit(" \t\n\r")))


def closes_at_end(collapsed: Column, closer: str) -> Column:
    """True when the first JSON value of the text runs to its last character.

    ``collapsed`` is the trimmed text with string literals collapsed to one
    character, so that brackets inside strings do not count. Valid only once
    the first value is known to parse: it spans the whole text exactly when
    the text ends with its closing bracket and the bracket depth first
    returns to zero at the last bracket.
    """
    brackets = F.regexp_replace(collapsed, r"[^\[\]{}]", "")
    step = F.when
    depth_zero_at = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("n"), F.lit(0).alias("z")),
        lambda acc, c: F.struct(
            (acc["d"] + step(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["n"] + 1).alias("n"),
            step(
                (acc["z"] == 0) & ((acc["d"] + step(c.isin("{", "["), 1).otherwise(-1)) == 0),
                acc["n"] + 1,
            ).otherwise(acc["z"]).alias("z"),
        ),
    )["z"]
    return collapsed.endswith(closer) & (
        (brackets == "{}") | (brackets == "[]") | (depth_zero_at == F.length(brackets))
    )


def dedup_doc(doc: Column) -> Column:
    """Resolve repeated names: first position, last value."""
    names = F.map_keys(doc)
    distinct = F.array_distinct(names)
    rebuilt = F.map_from_arrays(
        distinct,
        F.transform(
            distinct,
            lambda k: F.try_element_at(F.filter(F.map_entries(doc), lambda e: e["key"] == k), F.lit(-1))["value"],
        ),
    )
    return F.when(F.size(distinct) == F.size(names), doc).otherwise(rebuilt)


# A flat object: nothing but text between one opening and one closing
# brace. When such a text parses, its first value ends at its last character,
# so the full trailing-text check is skipped for most records.
FLAT_OBJECT = r"^\{[^\[\]{}]*+\}\z"


def value_reason(value: Column, trimmed: Column, parsed: Column) -> Column:
    """Why ``value`` is not exactly one JSON object; NULL when it is.

    ``trimmed`` is the value without surrounding JSON white space and
    ``parsed`` its ``from_json`` to ``DOC_TYPE``. The reasons are tested in
    order: null_value, empty, not_json, not_object (a value starting with a
    brace is never blank, so objects are judged first).
    """
    first = F.substring(trimmed, 1, 1)
    collapsed = F.regexp_replace(trimmed, STRING_LITERAL, "s")
    array_ok = F.from_json(trimmed, "array<string>", PARSE_OPTIONS).isNotNull()
    object_ok = parsed.isNotNull() & (trimmed.rlike(FLAT_OBJECT) | closes_at_end(collapsed, "}"))
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(first == "{", F.when(~object_ok, F.lit(NOT_JSON)))
        .when(F.regexp_replace(value, r"(?U)^[\s\x1c-\x1f]+$", "") == "", F.lit(EMPTY))
        .when(
            first == "[",
            F.when(array_ok & closes_at_end(collapsed, "]"), F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)),
        )
        .when(trimmed.rlike(SCALAR), F.lit(NOT_OBJECT))
        .otherwise(F.lit(NOT_JSON))
    )


def fence(df):
    """Stop the optimizer from copying expensive column expressions upward.

    Catalyst pushes a filter below the projection that computes the columns
    it tests, substituting their expressions; for a JSON parse that means
    parsing twice. Columns that pass through a one-row generator are plain
    inputs to everything above it, so each expression runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def with_parsed(
    df, value_col: str = "value", reason_col: str = "reason", doc_col: str = "doc", fenced: bool = True
):
    """Add ``reason`` and ``doc`` parsed from ``value_col`` in one pass.

    ``reason`` is NULL exactly when the value is one JSON object; ``doc`` is
    that object with repeated names resolved, NULL when rejected. Each
    intermediate is its own column so that it is computed once per row.
    With ``fenced`` (see ``fence``) the result may be filtered on ``reason``
    directly; without it, callers must materialize before filtering, and
    keep the input's partitioning.
    """
    value = F.col(value_col)
    trimmed = df.withColumn("__trim", strip_json_ws(value))
    parsed = trimmed.withColumn(
        "__obj",
        F.when(F.substring("__trim", 1, 1) == "{", F.from_json(F.col("__trim"), DOC_TYPE, PARSE_OPTIONS)),
    )
    judged = parsed.withColumn(reason_col, value_reason(value, F.col("__trim"), F.col("__obj")))
    with_doc = judged.withColumn(doc_col, F.when(F.col(reason_col).isNull(), dedup_doc(F.col("__obj"))))
    result = with_doc.drop("__trim", "__obj")
    return fence(result) if fenced else result


# An object that ``to_json`` would print as it is written, but for white space:
# flat, without escapes, and with numbers that can't be written shorter.
_SIMPLE = r'(?:"[^"\\\x00-\x1f]*+"|(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{0,4}[1-9])?|true|false|null)'


def _plain_object(space: str) -> str:
    """Pattern of such objects with ``space`` around their names and values."""
    member = f'{space}"\\w++"{space}:{space}{_SIMPLE}{space}'
    return rf"^\{{{member}(?:,{member})*+\}}\z"


PLAIN_OBJECT = _plain_object(f"{JSON_WS}*+")
COMPACT_OBJECT = _plain_object("")
# A text that stands in a JSON string as it is.
UNESCAPED = r'^[^"\\\x00-\x1f]*+\z'

# Column with the compact text of such objects.
PLAIN = "__plain_text"


def with_plain(df, value_col: str = "value", fenced: bool = True):
    """Like ``with_parsed``, but ordinary objects stay texts: PLAIN holds their
    compact text and ``doc`` is NULL. For all others PLAIN is NULL.

    Fields are read from the text and edited in it, at a fraction of the cost of
    building a document. Functions on records use PLAIN where a row has it.
    """
    value, plain = F.col(value_col), F.col(PLAIN)
    compact = F.regexp_replace(value, f'("[^"]*+")|{JSON_WS}++', "$1")
    df = df.withColumn(PLAIN, F.when(value.rlike(COMPACT_OBJECT), value).when(value.rlike(PLAIN_OBJECT), compact))
    # Repeated names are resolved in documents.
    names = df.withColumn("__names", F.json_object_keys(plain))
    df = names.withColumn(PLAIN, F.when(F.size(F.array_distinct("__names")) == F.size("__names"), plain)).drop("__names")
    df = with_parsed(df.withColumn("__rest", F.when(plain.isNull(), value)), "__rest", fenced=False).drop("__rest")
    df = df.withColumn("reason", F.when(plain.isNull(), F.col("reason")))
    return fence(df) if fenced else df


def _behind_name(name: str) -> Column:
    """What follows the name of a field in PLAIN, from its value on. Names occur
    once there, and no string holds a quote, so the name can't stand elsewhere."""
    return F.substring_index(PLAIN, f'"{name}":', -1)


def _bare_value(behind: Column) -> Column:
    """The number or literal that a text of ``_behind_name`` begins with."""
    return F.substring_index(F.substring_index(behind, ",", 1), "}", 1)


def plain_text(name: str) -> Column:
    """Text of a field in PLAIN; NULL when absent."""
    behind = _behind_name(name)
    content = F.when(behind.startswith('"'), F.substr(F.substring_index(behind, '"', 2), F.lit(2))).otherwise(_bare_value(behind))
    return F.when(F.col(PLAIN).contains(f'"{name}":'), content)


def set_plain(name: str, text: Column) -> Column:
    """PLAIN with a string field replaced in place, or appended last when absent."""
    plain, behind = F.col(PLAIN), _behind_name(name)
    json = F.when(text.rlike(UNESCAPED), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(F.to_json(string_variant(text)))
    old = F.when(behind.startswith('"'), F.length(F.substring_index(behind, '"', 2)) + 1).otherwise(F.length(_bare_value(behind)))
    replaced = F.concat(F.substring_index(plain, f'"{name}":', 1), F.lit(f'"{name}":'), json, F.substr(behind, old + 1))
    appended = F.concat(F.substring(plain, F.lit(1), F.length(plain) - 1), F.lit(f',"{name}":'), json, F.lit("}"))
    return F.when(plain.contains(f'"{name}":'), replaced).otherwise(appended)


def append_plain(name: str, suffix: str) -> Column:
    """PLAIN with ``suffix`` behind the text of a field that it has, which becomes
    a string."""
    if re.search(r'["\\\x00-\x1f]', suffix):
        return set_plain(name, F.concat(plain_text(name), F.lit(suffix)))
    before, behind = (re.sub(r"([\\$])", r"\\\1", text) for text in (f'"{name}":"', f'{suffix}"'))
    return F.regexp_replace(PLAIN, f'"{re.escape(name)}":(?:"([^"]*+)"|([^,}}]++))', f"{before}$1$2{behind}")


def holds(df, name: str, doc_col: str = "doc") -> Column:
    """Whether each row's object has the field, be it a text or a document."""
    held = has_field(F.col(doc_col), name)
    return F.when(F.col(PLAIN).isNotNull(), F.col(PLAIN).contains(f'"{name}":')).otherwise(held) if PLAIN in df.columns else held


# Where ``from_json`` keeps a text that doesn't parse.
CORRUPT = "__corrupt"


def flat_texts(value: Column, names: list[str]) -> Column:
    """The texts of the given fields of a flat object, as a struct; NULL for all
    other values.

    A string gives its content, a number its text as ``from_json`` prints it, and
    an absent or null field NULL. If the object doesn't parse, CORRUPT is set.
    Much cheaper than ``with_parsed``, but types and absent fields can't be told.
    """
    schema = ", ".join(f"`{name}` string" for name in [*names, CORRUPT])
    options = PARSE_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT}
    return F.when(value.rlike(FLAT_OBJECT), F.from_json(value, schema, options))


def with_field_json(df, names, doc_col: str = "doc"):
    """Add ``__json_<name>``: each field's value as compact JSON, computed once."""
    return df.withColumns({f"__json_{n}": F.to_json(F.col(doc_col)[n]) for n in names})


# ---------------------------------------------------------------------------
# Field access on a parsed document.


def has_field(doc: Column, name: str) -> Column:
    return F.map_contains_key(doc, F.lit(name))


def field_json(doc: Column, name: str, json: Column | None = None) -> Column:
    """The field's value as compact JSON text; NULL when absent.

    ``json`` passes a column already holding it (see ``with_field_json``), so
    that the value is printed once per row however often it is used.
    """
    return json if json is not None else F.to_json(doc[name])


def field_kind(doc: Column, name: str, json: Column | None = None) -> Column:
    """One of string, number, object, array, boolean, null; NULL when absent."""
    first = F.substring(field_json(doc, name, json), 1, 1)
    return (
        F.when(first.isNull(), F.lit(None).cast("string"))
        .when(first == '"', F.lit("string"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == "n", F.lit("null"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def string_value(doc: Column, name: str) -> Column:
    """A string field's content with escapes resolved."""
    return F.variant_get(doc[name], "$", "string")


def own_fields(raw: Column) -> Column:
    """An object's text without what stands in nested objects and arrays, at any
    depth; flat objects stay as they are."""
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))

    def step(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        kept = F.when((depth == 1) & ~token.isin("}", "]"), F.array_append(acc["kept"], token)).otherwise(acc["kept"])
        return F.struct(depth.alias("depth"), kept.alias("kept"))

    outer = F.array_join(F.aggregate(F.regexp_extract_all(raw, F.lit(TOKEN), 1), start, step)["kept"], "")
    flat = (F.locate("{", raw, 2) == 0) & (F.locate("[", raw, 2) == 0)
    return F.when(flat, raw).otherwise(outer)


def number_text(raw: Column, doc: Column, name: str, json: Column | None = None) -> Column:
    """A number field's text as written in ``raw``.

    Takes the last ``"name": number`` occurrence in the raw text that denotes
    the same value as the parsed field; falls back to the parser's text.
    """
    canonical = field_json(doc, name, json)
    pattern = '"' + re.escape(name).replace('"', '\\"') + '"' + JSON_WS + "*:" + JSON_WS + "*(" + NUMBER + ")"
    candidates = F.regexp_extract_all(own_fields(raw), F.lit(pattern), 1)
    same = F.filter(candidates, lambda c: c.try_cast("double") == canonical.try_cast("double"))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), canonical)


def key_text(raw: Column, doc: Column, name: str, json: Column | None = None) -> Column:
    """Field text for keys and edits.

    A string's content, a number as written, JSON null as ``null``, true and
    false as such, an object or array as empty text; NULL when absent.
    """
    kind = field_kind(doc, name, json)
    return (
        F.when(kind == "string", string_value(doc, name))
        .when(kind == "number", number_text(raw, doc, name, json))
        .when(kind == "null", F.lit("null"))
        .when(kind == "boolean", field_json(doc, name, json))
        .when(kind.isin("object", "array"), F.lit(""))
    )


def value_text(raw: Column, doc: Column, name: str, json: Column | None = None) -> Column:
    """Field text for typed payloads.

    A string's content, a number or boolean as written, an object or array as
    compact JSON; NULL when the field is absent or JSON null.
    """
    kind = field_kind(doc, name, json)
    return (
        F.when(kind == "string", string_value(doc, name))
        .when(kind == "number", number_text(raw, doc, name, json))
        .when(kind.isin("boolean", "object", "array"), field_json(doc, name, json))
    )


def time_text(raw: Column, doc: Column, name: str, json: Column | None = None) -> Column:
    """A time field's text: a string's content or a number as written."""
    kind = field_kind(doc, name, json)
    return F.when(kind == "string", string_value(doc, name)).when(
        kind == "number", number_text(raw, doc, name, json)
    )


# ---------------------------------------------------------------------------
# Edits that keep every other field, its order and its value.


def set_field(doc: Column, name: str, value: Column) -> Column:
    """Replace ``name`` in place, or append it last when absent.

    ``value`` is a variant column (see ``string_variant``).
    """
    replaced = F.transform_values(doc, lambda k, v: F.when(k == name, value).otherwise(v))
    appended = F.map_concat(doc, F.create_map(F.lit(name), value))
    return F.when(has_field(doc, name), replaced).otherwise(appended)


def set_fields(df, values: dict[str, Column], doc_col: str = "doc"):
    """The rows with several string fields of ``doc_col`` replaced in place, or
    appended in order when absent. Each text is computed once per row, not once
    for every field of the document."""
    names = {name: f"__set_{i}" for i, name in enumerate(values)}
    df = df.withColumns({f"{column}_text": values[name] for name, column in names.items()})
    if PLAIN in df.columns:
        for name, column in names.items():
            df = df.withColumn(PLAIN, set_plain(name, F.col(f"{column}_text")))
    # Rows without a document have nothing to edit in one.
    doc = F.col(doc_col)
    df = df.withColumns({column: F.when(doc.isNotNull(), string_variant(F.col(f"{column}_text"))) for column in names.values()})

    def changed(k: Column, v: Column) -> Column:
        for name, column in names.items():
            v = F.when(k == name, F.col(column)).otherwise(v)
        return v

    new = F.create_map(*[x for name, column in names.items() for x in (F.lit(name), F.col(column))])
    absent = F.map_filter(new, lambda k, v: ~F.map_contains_key(doc, k))
    edited = F.when(doc.isNotNull(), F.map_concat(F.transform_values(doc, changed), absent))
    return df.withColumn(doc_col, edited).drop(*names.values(), *[f"{column}_text" for column in names.values()])


def string_variant(text: Column) -> Column:
    """A JSON string value (or JSON null when ``text`` is NULL) as a variant."""
    return F.when(text.isNull(), F.parse_json(F.lit("null"))).otherwise(text.cast("variant"))


def null_variant() -> Column:
    return F.parse_json(F.lit("null"))


def printed(df, doc_col: str = "doc") -> Column:
    """Each row's object as compact JSON, be it a text or a document."""
    json = compact_json(F.col(doc_col))
    return F.coalesce(PLAIN, json) if PLAIN in df.columns else json


def compact_json(doc: Column) -> Column:
    """Print a document as compact JSON, keeping null fields and field order."""
    return F.to_json(doc)
