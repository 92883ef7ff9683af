"""Leaf extraction and canonicalization for compact JSON text of any nesting depth."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    element_at,
    exists,
    expr,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType

from grandstand.functions.columns import chunk_array, let
from grandstand.functions.json_text import STRING, decode, depths, encode

# Matches an optional key (group 1), a value or its opening bracket (group 2) and closing brackets.
_NODE = rf"(?:({STRING}):)?+({STRING}|\{{\}}|\[\]|[{{\[]|[^,\]}}]++)[\]}}]*+"
_NODES_SCHEMA = "array<struct<path: string, trail: array<int>, kinds: string, place: int, value: string>>"

_MAX_PLAIN_DIGITS = 20

# Scalars that are already in canonical form.
PLAIN_STRING = r'"[^"\\]*+"'
PLAIN_SCALAR = (
    f"{PLAIN_STRING}|true|false|null|0|-?[1-9][0-9]{{0,{_MAX_PLAIN_DIGITS - 1}}}+"
)


def extract_leaves(members: Column) -> Column:
    """Extract scalars and empty containers from compact, comma-separated ``"key":value`` members.

    Each leaf has a ``path`` (an RFC 6901 JSON Pointer), ``kinds`` (its enclosing bracket types) and
    a ``value`` (JSON text). For duplicate keys at any depth, only the last value is kept.
    """

    def deduplicate_leaves(sorted_nodes: Column) -> Column:
        def flag_replaced(node: Column, index: Column) -> Column:
            is_replaced = node["path"].eqNullSafe(get(sorted_nodes, index + 1)["path"])
            return struct(
                element_at(node["trail"], -1).alias("at"), is_replaced.alias("replaced")
            )

        def filter_leaves(replaced: Column) -> Column:
            leaves = F.filter(sorted_nodes, lambda node: ~node["value"].isin("{", "["))
            return F.filter(
                leaves, lambda leaf: ~exists(leaf["trail"], lambda i: replaced[i])
            )

        return let(
            sort_array(transform(sorted_nodes, flag_replaced))["replaced"],
            filter_leaves,
        )

    nodes = let(regexp_extract_all(members, lit(_NODE), 0), _parse_nodes)
    return let(sort_array(nodes), deduplicate_leaves)


def canonical(value: Column) -> Column:
    """Canonicalize compact JSON for comparison, ignoring key order, escaping and number notation.

    Numbers are compared by exact value, with no loss of precision.
    """

    def to_entry(leaf: Column) -> Column:
        return array(leaf["path"], leaf["kinds"], _canonicalize_scalar(leaf["value"]))

    leaves_json = to_json(
        transform(extract_leaves(concat(lit('"":'), value)), to_entry)
    )
    is_nested = value.startswith("{") | value.startswith("[")
    return when(is_nested & ~value.isin("{}", "[]"), leaves_json).otherwise(
        _canonicalize_scalar(value)
    )


def _parse_nodes(pieces: Column) -> Column:
    """Parse ``_NODE`` tokens into nodes in document order.

    A node's ``trail`` holds the indices of its ancestors followed by its own.

    A fold copies its accumulator at every step. To limit that cost, a first pass only finds the
    branch at which each chunk of tokens starts, and the nodes are then collected chunk by chunk.
    """

    def parse_token(depth: Column, index: Column) -> Column:
        key, value = (regexp_extract(pieces[index], _NODE, group) for group in (1, 2))
        return struct(
            key.alias("key"),
            value.alias("value"),
            depth.alias("depth"),
            index.alias("at"),
        )

    def append_next_branch(acc: Column, run: Column) -> Column:
        return concat(acc, array(aggregate(run, element_at(acc, -1), _update_branch)))

    def parse_chunks(chunks: Column) -> Column:
        root = expr(f"CAST(array(struct('', array(), '', 0, '{{')) AS {_NODES_SCHEMA})")
        start_branches = aggregate(
            F.slice(chunks, 1, size(chunks) - 1), array(root), append_next_branch
        )
        return flatten(zip_with(chunks, start_branches, _parse_chunk_nodes))

    return let(chunk_array(transform(depths(pieces), parse_token)), parse_chunks)


def _parse_chunk_nodes(run: Column, branch: Column) -> Column:
    def get_visited_nodes(state: Column) -> Column:
        return concat(state["earlier"], F.slice(state["branch"], -1, 1))

    def visit(state: Column, piece: Column) -> Column:
        next_branch = _update_branch(state["branch"], piece)
        return struct(
            next_branch.alias("branch"), get_visited_nodes(state).alias("earlier")
        )

    initial_state = struct(
        branch.alias("branch"), array().cast(_NODES_SCHEMA).alias("earlier")
    )
    return F.slice(
        aggregate(run, initial_state, visit, get_visited_nodes), 2, size(run)
    )


def _update_branch(branch: Column, piece: Column) -> Column:
    """Return the nodes from the root to the token ``piece``, given the previous token's branch."""
    depth = piece["depth"]
    is_array_element = piece["key"] == ""
    parent = branch[depth]
    sibling_index = coalesce(get(branch, depth + 1)["place"] + 1, lit(0))
    path_segment = when(is_array_element, sibling_index.cast("string")).otherwise(
        _escape_pointer_token(piece["key"])
    )
    node = struct(
        concat_ws("/", parent["path"], path_segment).alias("path"),
        concat(parent["trail"], array(piece["at"])).alias("trail"),
        concat(parent["kinds"], parent["value"]).alias("kinds"),
        sibling_index.alias("place"),
        piece["value"].alias("value"),
    )
    return concat(F.slice(branch, 1, depth + 1), array(node))


def _escape_pointer_token(key: Column) -> Column:
    tilde_escaped = replace(decode(key, StringType()), lit("~"), lit("~0"))
    return replace(tilde_escaped, lit("/"), lit("~1"))


def _canonicalize_scalar(value: Column) -> Column:
    """Normalize string escapes; write short integers in full and other numbers with an exponent."""
    integer_part, fraction_part, exponent_part = (
        regexp_extract(value, r"([0-9]+)\.?([0-9]*)[eE]?(.*)", group)
        for group in (1, 2, 3)
    )
    significand = rtrim(concat(integer_part, fraction_part), lit("0"))
    shift = length(integer_part) - length(significand)
    exponent = when(exponent_part == "", shift).otherwise(
        exponent_part.try_cast("decimal(37)") + shift
    )
    sign = when(value.startswith("-"), "-").otherwise("")
    digits = ltrim(significand, lit("0"))

    def format_exponent(exponent: Column) -> Column:
        is_short_integer = exponent.between(0, _MAX_PLAIN_DIGITS - length(digits))
        trailing_zeros = when(is_short_integer, repeat(lit("0"), exponent.cast("int")))
        return trailing_zeros.otherwise(concat(lit("e"), exponent.cast("string")))

    number = concat(sign, digits, let(exponent, format_exponent))
    return (
        when(value.contains("\\"), encode(decode(value, StringType())))
        .when(~value.rlike(r"\A[-0-9]"), value)
        .when(significand == "", "0")
        .otherwise(coalesce(number, value))
    )
