"""Regexes for the portal's CSV record boundaries, compatible with both Python and Spark.

A quote opens a value only at the start of a field; anywhere else, as in `3" pipe`, it is a literal.
A value can span multiple lines only if its closing quote also ends the field. Otherwise its
opening quote is *unclosed*, and the malformed record ends on that line.
"""

# Matches text up to the next unescaped quote.
QUOTED_CONTENT = r'[^"\\]*+(?:\\[\s\S]?+[^"\\]*+)*+'
CLOSING_QUOTE = r'"(?![^;\n])'

_SINGLE_LINE_QUOTED_CONTENT = r'[^"\\\n]*+(?:\\[^\n][^"\\\n]*+)*+'

FIELD = rf'(?>"{QUOTED_CONTENT}{CLOSING_QUOTE}|(?:"{_SINGLE_LINE_QUOTED_CONTENT}"|(?!"))[^;\n]*+)'
RECORD = rf"{FIELD}(?:;{FIELD})*+"

# Matches any complete fields followed by an opening quote with no valid closing quote.
UNCLOSED_RECORD_PREFIX = rf'(?:{FIELD};)*+(?!{FIELD})"'
