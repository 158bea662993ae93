"""String expressions for regex matching, whitespace handling and number parsing."""

from __future__ import annotations

import re
import string

from paceline.functions.sql import let, literal

_NUMBER_PATTERN = r"^\s*+[+-]?(?:\d++{point}?\d*+|{point}\d++)(?:[eE][+-]?\d++)?\s*+\z"
# The highest Unicode whitespace code point is the ideographic space, U+3000.
_UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def regex_matches(text: str, pattern: str) -> str:
    """Check whether the Java regular expression matches anywhere in the text."""
    return f"rlike({text}, {literal(pattern)})"


def regex_extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def regex_replace(text: str, pattern: str, replacement: str) -> str:
    """Replace every match in the text; ``$1`` refers to the first capture group."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def with_regex_groups(text: str, pattern: str, result: str) -> str:
    """Evaluate ``result`` if the pattern matches, else null. It must match the whole text.

    In ``result``, ``found.x`` refers to the named group ``(?<x>...)``, which is empty if it did not
    participate in the match. Groups are captured in a single match and must not contain semicolons.
    """
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    joined_groups = regex_replace(
        text, pattern, ";".join(f"${{{name}}}" for name in group_names)
    )
    struct_fields = ", ".join(
        f"'{name}', pieces[{index}]" for index, name in enumerate(group_names)
    )
    groups = let(
        "pieces", f"split({joined_groups}, ';')", f"named_struct({struct_fields})"
    )
    return f"IF({regex_matches(text, pattern)}, {let('found', groups, result)}, NULL)"


def strip(text: str, *, unicode: bool = False) -> str:
    """Remove leading and trailing whitespace. Spark's own ``trim`` only removes spaces."""
    return f"btrim({text}, {literal(_UNICODE_WHITESPACE if unicode else string.whitespace)})"


def normalise_whitespace(text: str) -> str:
    """Collapse each run of Unicode whitespace into a single space."""
    return regex_replace(text, r"\p{IsWhite_Space}+", " ")


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return f"({text} IS NULL OR {strip(text)} = '')"


def to_number(text: str, *, decimal_comma: bool = False) -> str:
    """Parse the text as a finite double, or return null.

    A plain cast would also accept ``NaN``, ``Infinity`` and Java's ``5d``.
    """
    is_number = regex_matches(
        text, _NUMBER_PATTERN.format(point="[.,]" if decimal_comma else r"\.")
    )
    normalised = f"replace({text}, ',', '.')" if decimal_comma else text
    # Modulo infinity leaves a finite number unchanged and turns an overflow into NaN.
    return (
        f"nanvl(IF({is_number}, double({normalised}), NULL) % double('Infinity'), NULL)"
    )


def is_finite(number: str) -> str:
    """Check whether a double is neither infinite nor NaN."""
    return f"abs({number}) < double('Infinity')"


def concat_ordered(text: str, order_by: str) -> str:
    """Concatenate a group's strings in ``order_by`` order. The group size must be bounded."""
    return f"concat_ws('', sort_array(collect_list(struct({order_by}, {text} AS piece))).piece)"
