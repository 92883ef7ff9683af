"""Lossless handling of semi-structured JSON records, with values kept as raw JSON text.

Decoding a record into a struct drops undeclared keys and conflates missing keys with nulls, and
decoding it into a variant reformats numbers. Instead, a line is only split into its top-level
members. Individual values are then decoded or replaced, and the members are joined back together.
"""

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    to_json,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegralType, StringType

from grandstand.functions.columns import let, offsets
from grandstand.functions.text import trim

# Matches a string literal in JSON that is already known to be valid.
STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'

# Strict RFC 8259 patterns for scalars, and for compact objects and arrays of scalars.
_CHARACTERS = r'[^"\\\x00-\x1f]*'
_STRICT_STRING = (
    rf'"{_CHARACTERS}(?:\\(?:["\\/bfnrt]|u\p{{XDigit}}{{4}}){_CHARACTERS})*+"'
)
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?+(?:[eE][-+]?[0-9]+)?+"
_SCALAR = f"{_STRICT_STRING}|true|false|null|{_NUMBER}"
_FLAT_OBJECT = rf'\{{(?:{_STRICT_STRING}:(?:{_SCALAR})(?:,(?=")|(?=\}})))*+\}}'
_FLAT_ARRAY = rf"\[(?:(?:{_SCALAR})(?:,(?!\])|(?=\])))*+\]"
_SIMPLE_VALUE = f"{_SCALAR}|{_FLAT_OBJECT}|{_FLAT_ARRAY}"
_SIMPLE_RECORD = (
    rf'\A\{{(?:{_STRICT_STRING}: ?(?:{_SIMPLE_VALUE})(?:, ?(?=")|(?=\}})))*+\}}\z'
)

# Redundant escapes: surrogate pairs, and single code units except controls, quote and backslash.
_REDUNDANT_ESCAPES = (
    r"(?i:\\ud[89ab]..\\ud[c-f]..|\\u(?!00[01]|0022|005c|d[89a-f])....)++"
)

# Delimits members in the intermediate string. It cannot occur in compact JSON.
_SEPARATOR = "\t"


@dataclass(frozen=True)
class RecordLayout:
    """Maps a record's known keys to positions in its *members*, an array of compact JSON text.

    The array starts with the value of each known key, followed by any extra members as
    ``"key":value``. An empty string marks a missing member. A *usual* line has its known keys in
    the declared order and at most one extra key after them; it is split by a fast path that is ten
    times faster than the general parser.
    """

    keys: tuple[str, ...]

    def __post_init__(self):
        if not self.keys:
            raise ValueError("a record layout needs at least one known key")

    def match_usual(self, line: Column) -> Column:
        """Run the fast path for ``split``: validate and delimit usual lines, pass others through."""
        key_prefixes = [re.escape(_format_key_prefix(key)) for key in self.keys]
        value_pattern = f" ?({_SIMPLE_VALUE})"
        known_pattern = "".join(
            rf'(?:{prefix}{value_pattern}(?:, ?(?=")|(?=\}})))?+'
            for prefix in key_prefixes
        )
        extra_pattern = (
            f'(?:(?=")(?!{"|".join(key_prefixes)})("{_CHARACTERS}":){value_pattern})?+'
        )
        *group_refs, extra_value_ref = (
            f"${group}" for group in range(1, len(key_prefixes) + 3)
        )
        replacement = _SEPARATOR.join(group_refs) + extra_value_ref
        return regexp_replace(
            line, rf"\A\{{{known_pattern}{extra_pattern}\}}\z", replacement
        )

    def split(self, line: Column, fast_result: Column) -> Column:
        """Split a line into members; return null unless the trimmed line is a single JSON object.

        ``fast_result`` is a column holding ``match_usual(line)``. For duplicate keys, the last
        value is kept. Redundant escape sequences are decoded.
        """

        def parse_fallback(text: Column) -> Column:
            return when(is_object(text), self._take_apart(text))

        # A match strips the keys, so compare lengths. Inequality alone does not imply a match,
        # because invalid UTF-8 is also replaced.
        is_match = octet_length(fast_result) < octet_length(line)
        delimited = when(is_match, fast_result).otherwise(
            let(trim(line), parse_fallback)
        )
        unescaped = when(is_match & ~fast_result.contains("\\"), fast_result).otherwise(
            let(delimited, _unescape)
        )
        return F.split(unescaped, _SEPARATOR)

    def join(self, members: Column) -> Column:
        """Serialize the members as one line of compact JSON."""
        values = {key: self.value(members, key) for key in self.keys}
        known_members = (
            when(v != "", concat(lit(_format_key_prefix(key)), v))
            for key, v in values.items()
        )
        return concat(
            lit("{"), concat_ws(",", *known_members, self.others(members)), lit("}")
        )

    def value(self, members: Column, key: str) -> Column:
        """Return a known key's value as JSON text, or an empty string if the key is missing."""
        return get(members, self.keys.index(key))

    def with_value(self, members: Column, key: str, value: Column) -> Column:
        """Return the members with a known key set to the JSON text ``value``."""
        index = self.keys.index(key)
        tail = F.slice(members, index + 2, size(members))
        return concat(F.slice(members, 1, index), array(value), tail)

    def key_count(self, members: Column) -> Column:
        """Count the keys present in the record."""
        return size(array_remove(members, ""))

    def head(self, member: Column, index: Column) -> Column:
        """Truncate a member after its value's first character, which identifies the type."""
        prefix = regexp_extract(member, f"{STRING}:.", 0)
        return when(index < len(self.keys), substring(member, 1, 1)).otherwise(prefix)

    def entry(self, member: Column, index: Column) -> tuple[Column, Column]:
        """Return the key and raw JSON value of the member at ``index``."""
        is_known = index < len(self.keys)
        extra_key = decode(regexp_extract(member, STRING, 0), StringType())
        key = when(is_known, get(lit(list(self.keys)), index)).otherwise(extra_key)
        return key, when(is_known, member).otherwise(_strip_key(member))

    def others(self, members: Column) -> Column:
        """Return the members whose keys are not in the layout, each as ``"key":value``."""
        return array_remove(F.slice(members, len(self.keys) + 1, size(members)), "")

    def _take_apart(self, text: Column) -> Column:
        """Parse any valid JSON object into the delimited format that ``match_usual`` produces."""
        known_keys = lit(list(self.keys))

        def to_entry(member: Column, index: Column) -> Column:
            key = let(
                regexp_extract(member, STRING, 0), lambda key: decode(key, StringType())
            )
            return struct(
                key.alias("key"), struct(index, member.alias("text")).alias("member")
            )

        def apply_layout(sorted_entries: Column) -> Column:
            def get_last_value(key: Column) -> Column:
                matches = F.filter(sorted_entries, lambda entry: entry["key"] == key)
                return _strip_key(try_element_at(matches, lit(-1))["member"]["text"])

            def should_keep_extra(entry: Column, index: Column) -> Column:
                is_last = ~entry["key"].eqNullSafe(
                    get(sorted_entries, index + 1)["key"]
                )
                return is_last & ~array_contains(known_keys, entry["key"])

            extra_members = sort_array(
                F.filter(sorted_entries, should_keep_extra)["member"]
            )["text"]
            ordered_members = concat(
                transform(known_keys, get_last_value), extra_members
            )
            return array_join(ordered_members, _SEPARATOR, null_replacement="")

        members = _split_top_level(_compact(substring(text, 2, length(text) - 2)))
        return let(sort_array(transform(members, to_entry)), apply_layout)


def is_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object with no surrounding whitespace.

    Most records are validated by a single regex match.
    """
    return (
        text.startswith("{")
        & text.endswith("}")
        & (text.rlike(_SIMPLE_RECORD) | is_json(text))
    )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one standard JSON value, of any length and depth.

    Spark's parser accepts trailing content and rejects long numbers, long keys and deep nesting.
    This check reduces the text to a skeleton, with ``0`` for a scalar and ``":`` for a key. A regex
    validates the token order, and a stack checks that each comma and bracket matches its container.
    """
    valid_strings_pattern = rf"\A(?:{_STRICT_STRING}|[^\x22]++)*+\z"
    skeleton = regexp_replace(text, STRING, '"')
    for pattern, replacement in [
        (f"true|false|null|{_NUMBER}", "0"),
        (r"[ \t\n\r]+", ""),
        (r'"(?!:)|\{\}|\[\]', "0"),
    ]:
        skeleton = regexp_replace(skeleton, pattern, replacement)
    item_pattern = r'(?:\{":|\[)*+0[}\]]*+'

    def is_well_formed(skeleton: Column) -> Column:
        # Treat each comma as closing and reopening its container.
        expanded = replace(replace(skeleton, lit(',"'), lit("}{")), lit(","), lit("]["))
        brackets = regexp_replace(expanded, r'\{"?:0\}|\[0\]|[":0]', "")
        return skeleton.rlike(
            rf'\A{item_pattern}(?:,(?:":)?+{item_pattern})*+\z'
        ) & _is_balanced(brackets)

    return coalesce(
        text.rlike(valid_strings_pattern) & let(skeleton, is_well_formed), lit(False)
    )


def depths(tokens: Column) -> Column:
    """Return the nesting depth before each JSON token. String literals must not span tokens."""

    def get_depth_delta(token: Column) -> Column:
        brackets = regexp_replace(token, rf'{STRING}|[^"{{}}\[\]]++', "")
        return let(brackets, lambda b: length(b) - 2 * length(translate(b, "{[", "")))

    return offsets(transform(tokens, get_depth_delta))


def json_type(value: Column) -> Column:
    """Return a raw JSON value's type, such as ``number``, or ``absent`` for an empty string."""
    type_names = {
        "": "absent",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
        "[": "array",
        "{": "object",
    }
    type_by_prefix = map_from_arrays(
        lit(list(type_names)), lit(list(type_names.values()))
    )
    return coalesce(
        try_element_at(type_by_prefix, substring(value, 1, 1)), lit("number")
    )


def encode(value: Column) -> Column:
    """Serialize any value as compact JSON, keeping nulls and leaving non-ASCII text unescaped."""
    wrapped = to_json(array(value), {"ignoreNullFields": "false"})
    return regexp_extract(wrapped, r"(?s)\A\[(.*)\]\z", 1)


def decode(value: Column, data_type: DataType) -> Column:
    """Parse JSON text as ``data_type``; return null if it is missing, null or of another type.

    ``StringType`` is the exception: values of other types are returned as compact JSON text.
    """
    if isinstance(data_type, BooleanType):
        return when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, IntegralType):
        return value.try_cast(data_type)
    parsed = get(from_json(concat(lit("["), value, lit("]")), ArrayType(data_type)), 0)
    if not isinstance(data_type, StringType):
        return parsed
    unquoted = when(value.contains("\\"), parsed).otherwise(replace(value, lit('"')))
    return when(value.startswith('"'), unquoted).when(~value.isin("", "null"), value)


def _format_key_prefix(key: str) -> str:
    return json.dumps(key, ensure_ascii=False) + ":"


def _compact(text: Column) -> Column:
    return regexp_replace(text, rf'\G((?:{STRING}|[^"\s]+)*+)\s+', "$1")


def _strip_key(member: Column) -> Column:
    return regexp_replace(member, rf"\A{STRING}:", "")


def _split_top_level(body: Column) -> Column:
    """Split a valid JSON object's body on the commas outside strings and nested containers."""

    def merge_nested_tokens(tokens: Column) -> Column:
        delimiters = transform(
            depths(tokens), lambda d: when(d == 0, _SEPARATOR).otherwise(",")
        )
        delimited = array_join(
            zip_with(delimiters, tokens, lambda a, b: concat(a, b)), ""
        )
        return array_remove(F.split(delimited, _SEPARATOR), "")

    def split_members(body: Column) -> Column:
        tokens = regexp_extract_all(body, lit(f'(?:{STRING}|[^",]+)++'), 0)
        return when(
            body.contains("{") | body.contains("["), let(tokens, merge_nested_tokens)
        ).otherwise(tokens)

    return let(body, split_members)


def _is_balanced(brackets: Column) -> Column:
    def push_or_pop(stack: Column, bracket: Column) -> Column:
        is_pair = concat(left(stack, lit(1)), bracket).isin("{}", "[]")
        return when(is_pair, substr(stack, lit(2))).otherwise(concat(bracket, stack))

    return aggregate(F.split(brackets, ""), lit(""), push_or_pop) == ""


def _unescape(text: Column) -> Column:
    """Replace redundant escape sequences in valid JSON with their literal characters."""

    def unescape_token(token: Column) -> Column:
        decoded = F.decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return (
            when(token.rlike(rf"\A{_REDUNDANT_ESCAPES}"), decoded)
            .when(token == "\\/", "/")
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(rf"[^\\]+|{_REDUNDANT_ESCAPES}|\\."), 0)
    unescaped = array_join(transform(tokens, unescape_token), "")
    return when(text.contains("\\"), unescaped).otherwise(text)
