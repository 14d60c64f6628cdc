"""String helpers for phone masking, IPv4 and integer parsing, and CSV quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone numbers have 11 digits; the middle four are sensitive.
_PHONE = "([0-9]{3})[0-9]{4}([0-9]{4})"
_MASKED_PHONE = "$1****$2"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def mask_phone(phone: Column) -> Column:
    """Mask the middle four digits of every phone number in a string."""
    return F.regexp_replace(phone, _PHONE, _MASKED_PHONE)


def parse_strict_integer(expr: str, data_type: str) -> Column:
    """Cast the SQL expression ``expr`` to ``data_type``; null unless optionally signed digits.

    The cast rejects all other input except whitespace around the digits, so checking the first
    and last characters is sufficient, and much cheaper than a regex.
    """
    has_valid_ends = (
        f"{expr} >= '+' AND {expr} < ':' AND right({expr}, 1) BETWEEN '0' AND '9'"
    )
    return F.expr(
        f"CASE WHEN {has_valid_ends} THEN try_cast({expr} AS {data_type}) END"
    )


def ipv4_number(ip: Column) -> Column:
    """Convert a dotted IPv4 address to an unsigned 32-bit number, or null if it is malformed."""
    octets = F.split(ip, r"\.")
    number = sum(octets[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
    return F.when(ip.rlike(_IPV4), number)


def format_csv_field(text: Column) -> Column:
    """Format an RFC 4180 field. Null becomes an empty field, so empty strings are quoted."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quotes = text == ""
    for special_char in ',"\r\n':
        needs_quotes |= text.contains(special_char)
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))
