"""IPv4 address expressions: validation, integer form and coarse bucket keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# One octet: one to three ASCII digits with a value of 0-255 (leading zeros allowed).
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01][0-9][0-9]|[0-9][0-9]?)"
# A whole address: four octets separated by dots, nothing else.
_IPV4 = "^" + r"\.".join([_OCTET] * 4) + r"\z"


def ip_to_int(ip) -> Column:
    """Address text to its number a*2^24 + b*2^16 + c*2^8 + d as a bigint.

    Null unless the text is exactly four parts of 1-3 ASCII digits, each 0-255, with no blanks.
    """
    ip = _col(ip)
    parts = F.split(ip, r"\.")
    octets = [F.get(parts, i).cast("bigint") for i in range(4)]
    number = F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    return F.when(ip.rlike(_IPV4), number)


def ip_join_key(ip, bits: int = 16) -> Column:
    """Coarse bucket of an address: its top ``bits`` bits (the /16 block by default)."""
    return F.shiftright(ip_to_int(ip), 32 - bits)
