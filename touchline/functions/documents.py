"""Access to feed documents stored as JSON text.

A raw row carries one whole JSON envelope as text.  It is parsed once into a
``VARIANT`` value and fields are read by path with a target type, so fields the
code does not name are never materialised and quoted numbers (``"7"``) still read
as integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON insignificant white space: space, tab, line feed, carriage return.
JSON_BLANKS = " \t\n\r"

# Serialised values of an ``errors`` member that mean "no error".
EMPTY_ERROR_VALUES = ["null", "[]", "{}", '""', "0", "false"]


# What the parser takes: bytes of a document, and levels of nesting (one of them is the array around it).
LARGEST, DEEPEST = 16_000_000, 1000

# Stands after the text in the array that is parsed; missing there when the text closed the array itself.
_END = "end of text"

# A JSON string. Possessive, so that long texts need no stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _wrapped(raw: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END}"]')))


def _looks_like_object(raw: Column) -> Column:
    starts = F.left(F.ltrim(raw, F.lit(JSON_BLANKS)), F.lit(1)) == F.lit("{")
    return starts & (F.right(F.rtrim(raw, F.lit(JSON_BLANKS)), F.lit(1)) == F.lit("}"))


def _document_from(raw: Column, wrapped: Column) -> Column:
    whole = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END)
    single = F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    ok = _looks_like_object(raw) & wrapped.isNotNull() & whole & single
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_document(raw: Column) -> Column:
    """Parse text that holds exactly one JSON object; NULL for anything else.

    Spark's JSON parser stops after the first complete value, so ``{...} junk`` or
    ``{...}{...}`` would parse.  The text is therefore parsed as the first element
    of an array whose second is a marker: trailing values become a syntax error or
    further elements, and a text that closes the array itself hides the marker.
    The text must also start with ``{`` and end with ``}`` once surrounding white
    space is ignored.

    Where a key repeats within one object, its last value counts. For that the
    session needs the setting that :func:`with_document` makes.

    As a column expression the parse may be evaluated more than once per row;
    :func:`with_document` parses exactly once and is what the operators use.
    """
    return _document_from(raw, _wrapped(raw))


def nesting(raw: Column) -> Column:
    """How deep the objects and arrays of a JSON text are nested."""
    brackets = F.split(F.regexp_replace(raw, rf"{_STRING}|[^\[\]{{}}]++", ""), "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(state: Column, bracket: Column) -> Column:
        now = state["now"] + F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(brackets, start, step)["most"]


def beyond_limits(raw: Column) -> Column:
    """True when a text looks like one object but is too large or too deep for the parser to tell."""
    return _looks_like_object(raw) & ((F.octet_length(raw) > LARGEST) | (nesting(raw) >= DEEPEST))


def with_document(
    df: DataFrame, raw_col: str = "raw_data", out: str = "doc", name_col: str = "source_file"
) -> DataFrame:
    """Add ``out``: the parsed document of ``raw_col`` (see :func:`parse_document`).

    The parse is the output of a one-element generator.  Predicates on fields of
    the document (``league_id IS NOT NULL``, a competition name) can then not be
    pushed below it, so Catalyst never copies the parse into a filter near the
    scan: every text is parsed exactly once.

    A text that looks like an object but exceeds what the parser takes (``LARGEST``
    bytes, ``DEEPEST`` levels) ends the run with an error that names its file, since
    rejecting it could lose a valid document.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tmp, raw = "__wrapped_doc", F.col(raw_col)
    parsed = df.select("*", F.inline(F.array(F.struct(_wrapped(raw).alias(tmp)))))
    name = F.coalesce(F.col(name_col), F.lit("?")) if name_col in df.columns else F.lit("?")
    error = F.raise_error(F.concat(F.lit("beyond the limits of the JSON parser: "), name)).cast("variant")
    doc = _document_from(raw, F.col(tmp))
    return parsed.withColumn(out, F.when(F.col(tmp).isNull() & beyond_limits(raw), error).otherwise(doc)).drop(tmp)


def compact(raw: Column) -> Column:
    """A JSON text without the white space between its values; all else stays as written."""
    return F.regexp_replace(raw, f"({_STRING})|[{JSON_BLANKS}]+", "$1")


def comparable(raw: Column) -> Column:
    """A text that equal JSON documents share, whatever their key order and white space.

    Numbers are compared as written, with all their digits: ``1`` and ``1.0`` differ. They are turned into marked
    strings before the text is parsed, since parsing would round long ones.
    """
    number = rf'\G((?:[^"\-0-9]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+)'
    return F.to_json(F.try_parse_json(F.regexp_replace(raw, number, r'$1"\\u0001$2"')))


def get(doc: Column, path: str, type_name: str) -> Column:
    """Typed field at a JSON path; missing paths, JSON null and uncastable values give NULL."""
    return F.try_variant_get(doc, path, type_name)


def get_value(doc: Column, path: str) -> Column:
    """The sub-document at a path as a VARIANT (SQL NULL when the path is missing)."""
    return F.try_variant_get(doc, path, "variant")


def array_at(doc: Column, path: str) -> Column:
    """The array at a path as ``array<variant>``; NULL when missing or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def array_length(doc: Column, path: str) -> Column:
    """Number of elements of the array at a path; 0 when missing or not an array."""
    return F.coalesce(F.array_size(array_at(doc, path)), F.lit(0)).cast("int")


def errors_present(doc: Column) -> Column:
    """True when the envelope's ``errors`` member holds something other than an empty value.

    Empty values are: member absent, JSON null, ``[]``, ``{}``, ``""``, zero and ``false``.
    """
    errors = get_value(doc, "$.errors")
    kind = F.schema_of_variant(errors)
    numeric_zero = (kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")) & (
        F.try_variant_get(errors, "$", "double") == F.lit(0.0)
    )
    empty = (
        errors.isNull()
        | F.is_variant_null(errors)
        | F.to_json(errors).isin(EMPTY_ERROR_VALUES)
        | numeric_zero
    )
    return ~F.coalesce(empty, F.lit(False))
