"""Strict JSON parsing that preserves the original representation of every value.

With a string schema, ``from_json`` normalizes numbers (``1.50`` becomes ``1.5``) and cannot distinguish a number
or object from a string with the same text. To avoid this, one regular expression first converts every string and
number to a *tagged* string: ``"abc"`` to ``":abc"`` and ``1.50`` to ``"1.50:"``. Spark then parses the result,
and the first character of a tagged value identifies its type.
"""

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# An unterminated string matches to the end of the input, and a number used as an object key is not tagged:
# tagging must never make malformed JSON valid.
_STRING = rf'"({_STRING_BODY})(?:"|\\?\z)'
_NUMBER = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def array_elements(document: str) -> str:
    """Parse a JSON array into tagged elements. Returns null unless the whole document is exactly one array."""
    tagged = f"""regexp_replace({document}, r'(?s){_STRING}|{_NUMBER}', '"$2:$1"')"""
    # The parser ignores trailing content after the first value. Append an untagged sentinel, which no input can
    # produce: it is the second element only if the document is exactly one value.
    wrapped = f"""from_json(concat('[', {tagged}, ',["end"]]'), 'array<array<string>>', {_STRICT_JSON_OPTIONS})"""
    return f"transform(array({wrapped}), parsed -> if(get(parsed, 1) = array('end'), parsed[0], NULL))[0]"


def is_object(tagged: str) -> str:
    """Check whether a tagged value is a JSON object."""
    return f"startswith({tagged}, '{{')"


def object_members(tagged: str) -> str:
    """Parse a tagged object into a map of tagged keys to tagged values, preserving order and duplicate keys."""
    return f"from_json({tagged}, 'map<string, string>', {_STRICT_JSON_OPTIONS})"


def tagged_name(name: str) -> str:
    """Return the key for a field name in the ``object_members`` map."""
    return f":{name}"


def json_type(tagged: str) -> str:
    """Return the type of a tagged value: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    return f"""CASE WHEN {tagged} IS NULL THEN 'null'
                    WHEN startswith({tagged}, ':') THEN 'string'
                    WHEN endswith({tagged}, ':') THEN 'number'
                    WHEN startswith({tagged}, '[') THEN 'array'
                    WHEN {is_object(tagged)} THEN 'object'
                    ELSE 'boolean' END"""


def scalar_text(tagged: str) -> str:
    """Return the decoded string, original number literal, or 'true'/'false'. Null and nested values return null."""
    return f"""CASE WHEN startswith({tagged}, ':') THEN substr({tagged}, 2)
                    WHEN left({tagged}, 1) NOT IN ('[', '{{') THEN substring_index({tagged}, ':', 1) END"""


def value_text(tagged: str) -> str:
    """Like ``scalar_text``, but return arrays and objects as JSON strings."""
    untagged = f"""regexp_replace({tagged}, r'(?s)("):({_STRING_BODY}")|"([^":]++):"', '$1$2$3')"""
    return f"coalesce({scalar_text(tagged)}, {untagged})"
