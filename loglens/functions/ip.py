"""Address expressions: masking to a /24 network, numbering and sort keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to three ASCII digits with a value of 0-255 (leading zeros allowed).
OCTET = r"(?:[0-9]{1,2}|[01][0-9]{2}|2[0-4][0-9]|25[0-5])"
# Exactly four such groups separated by dots, anchored at the very end of the text.
DOTTED_QUAD = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"
MAX_IPV4 = 2**32 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_ip(ip: Column | str) -> Column:
    """Replace everything after the last '.' with '0' (a /24 network).

    Text without a '.' is returned unchanged and null stays null; no trimming.
    """
    ip = _col(ip)
    last_part = F.substring_index(ip, ".", -1)
    kept = F.substring(ip, F.lit(1), F.length(ip) - F.length(last_part))
    return F.when(F.instr(ip, ".") > 0, F.concat(kept, F.lit("0"))).otherwise(ip)


def is_dotted_quad(ip: Column | str) -> Column:
    """True for exactly four groups of 1-3 ASCII digits, each 0-255 (a valid IPv4 text).

    One regular-expression match; cheaper than the number itself, so filters
    that only need validity should use this.
    """
    return _col(ip).rlike(DOTTED_QUAD)


def ip_to_number(ip: Column | str) -> Column:
    """Dotted IPv4 text to its 32-bit number as BIGINT; null for anything malformed.

    Exactly four groups of 1-3 ASCII digits, each 0-255, are required (the same
    rule as :func:`is_dotted_quad`).  The text is split once and checked with
    plain string functions, which is about twice as fast as matching the
    pattern; only checked digits are converted.
    """
    parts = F.split(_col(ip), r"\.")
    octets = [F.get(parts, i) for i in range(4)]
    well_formed = F.size(parts) == 4
    for o in octets:
        well_formed = well_formed & F.length(o).between(1, 3) & (F.translate(o, "0123456789", "") == "")
    values = [o.try_cast("bigint") for o in octets]
    in_range = (values[0] <= 255) & (values[1] <= 255) & (values[2] <= 255) & (values[3] <= 255)
    number = values[0] * 16777216 + values[1] * 65536 + values[2] * 256 + values[3]
    return F.when(well_formed, F.when(in_range, number))


def ip_sort_key(ip_num: Column | str) -> Column:
    """Ten-digit zero-padded decimal text, so text order equals numeric order."""
    return F.lpad(_col(ip_num).cast("string"), 10, "0")
