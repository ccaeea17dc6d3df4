"""Repair record IDs corrupted by spreadsheets and other systems.

An ID consists of 15 case-sensitive characters and a 3-character checksum. Each checksum character
encodes a 5-bit mask of the uppercase positions in a group of five characters. The checksum can
therefore be recomputed from the casing, and the casing restored from the checksum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Checksum characters for the values 0 to 31.
_CHECKSUM_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ012345"

_WRAPPED_ID_PATTERN = r"""\A[\s'",;]*([0-9A-Za-z]{15}(?:[0-5A-Za-z]{3})?)[\s'",;]*\z"""
_GROUP_SIZE = 5
_NUM_GROUPS = 3


def repair_id(text: Column | str) -> Column:
    """Normalize a padded, quoted, 15-character or case-folded ID to its 18-character form.

    Returns null if the input is not an ID.
    """
    extracted_id = F.nullif(F.regexp_extract(text, _WRAPPED_ID_PATTERN, 1), F.lit(""))

    def repair(record_id: Column) -> Column:
        is_short = F.length(record_id) == _GROUP_SIZE * _NUM_GROUPS
        return F.when(is_short, _append_checksum(record_id)).when(
            ~is_short, _restore_case(record_id)
        )

    return F.transform(F.array(extracted_id), repair)[0]


def _append_checksum(short_id: Column) -> Column:
    uppercase_mask = F.regexp_replace(
        F.regexp_replace(short_id, "[^A-Z]", "0"), "[A-Z]", "1"
    )

    def encode_group(group_index: Column) -> Column:
        bits = F.reverse(
            F.substring(uppercase_mask, group_index * _GROUP_SIZE + 1, _GROUP_SIZE)
        )
        return F.substring(
            F.lit(_CHECKSUM_ALPHABET), F.conv(bits, 2, 10).cast("int") + 1, 1
        )

    return F.concat_ws(
        "", short_id, F.transform(_index_sequence(_NUM_GROUPS), encode_group)
    )


def _restore_case(full_id: Column) -> Column:
    checksum = F.upper(F.right(full_id, F.lit(_NUM_GROUPS)))

    def restore_char(index: Column) -> Column:
        checksum_char = F.substring(checksum, (index / _GROUP_SIZE).cast("int") + 1, 1)
        is_upper = (
            F.getbit(
                F.position(checksum_char, F.lit(_CHECKSUM_ALPHABET)) - 1,
                index % _GROUP_SIZE,
            )
            == 1
        )
        character = F.substring(full_id, index + 1, 1)
        return F.when(is_upper, F.upper(character)).otherwise(F.lower(character))

    return F.concat_ws(
        "",
        F.transform(_index_sequence(_GROUP_SIZE * _NUM_GROUPS), restore_char),
        checksum,
    )


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))
