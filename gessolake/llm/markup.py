"""Column expressions for extracting text and metadata from HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rtrim,
    trim,
    when,
)

# Matches comments, boilerplate elements, other tags and entities. Unclosed markup matches to the
# end of the input so that it is scanned only once.
NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
    r"|<[a-z/!?][^>]*+(?:>|\z)"
    r"|&#?\w{1,10};"
)
ROOT_TAG = r"(?i)<html\b[^>]*+"
LANGUAGE_ATTRIBUTE = r"""(?i)[\s:]lang\s*+=\s*+["']?([\w-]++)"""
HOST = r"^\s*+(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"

# Second-level labels of country-code public suffixes, such as co.uk.
REGISTRY_LABELS = "ac|co|com|edu|gov|net|org"

# Maximum hostname length allowed by DNS.
MAX_HOST_LENGTH = 253


def visible_text(html: Column | str) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers."""
    return regexp_replace(html, NON_CONTENT_PATTERN, " ")


def markup_language(html: Column | str) -> Column:
    """Extract the root element's ``lang`` attribute, or an empty string if it is missing."""
    return regexp_extract(regexp_extract(html, ROOT_TAG, 0), LANGUAGE_ATTRIBUTE, 1)


def language_code(tag: Column) -> Column:
    """Extract the primary subtag of a tag such as ``pt-BR``, or null if it names no language."""
    code = regexp_extract(lower(trim(tag)), r"^([a-z]{2,3})(?:[-_]|$)", 1)
    return when(~code.isin("", "mis", "und"), code)


def host_name(url: Column) -> Column:
    """Extract a URL's lowercase hostname, or null if invalid. A bare name is treated as a host."""
    host = regexp_extract(lower(url), HOST, 1)
    return when(length(host).between(1, MAX_HOST_LENGTH), rtrim(host, lit(".")))


def domain_name(host: Column) -> Column:
    """Extract a host's registered domain, or null if the name has no dot."""
    pattern = rf"[^.]+\.(?:(?:{REGISTRY_LABELS})\.[a-z]{{2}}|[a-z][^.]*)$"
    return regexp_substr(host, lit(pattern))


def address_suffix(host: Column) -> Column:
    """Extract a host's top-level domain, or null for an IP address or a name with no dot."""
    return regexp_substr(host, lit(r"(?<=\.)[a-z][^.]*$"))
