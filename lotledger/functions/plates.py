"""Licence plate cleaning and fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.domain import SHARED_PLATES

# Legacy processors sent plates as stringified tuples, such as ('47K-30816',). These constants
# match the quoted value and list the surrounding characters to strip.
_QUOTED_PATTERN = r"""['"]([^'"]+)['"]"""
_WRAPPER_CHARACTERS = "()',\""


def clean_plate(text: Column) -> Column:
    """Extract the first quoted value, or else trim wrapper characters. Null becomes ''."""
    quoted = F.nullif(F.regexp_extract(text, _QUOTED_PATTERN, 1), F.lit(""))
    return F.coalesce(quoted, F.btrim(text, F.lit(_WRAPPER_CHARACTERS)), F.lit(""))


def is_identifying_plate(plate: Column) -> Column:
    """Return false for placeholder plates, which are shared by many vehicles."""
    return ~plate.isin(*SHARED_PLATES)


def deletion_hashes(plate: Column, width: int = 1) -> Column:
    """Return one hash for each possible deletion of `width` adjacent code points from a plate.

    Each hash covers the prefix and suffix around the deletion, so two plates share a hash when they
    match everywhere else. A width of 0 marks a position where a character may have been dropped.
    """
    last_pos = F.length(plate) - width

    def hash_deletion_at(pos: Column) -> Column:
        return F.xxhash64(pos, F.left(plate, pos), F.substr(plate, pos + (width + 1)))

    return F.when(
        last_pos >= 0, F.transform(F.sequence(F.lit(0), last_pos), hash_deletion_at)
    )


def substitution_hashes(plate: Column) -> Column:
    """Return one hash per code point, shared by plates that differ only at that position.

    Each character is hashed with its position, then masked by removing its hash from the XOR of
    all character hashes. This keeps the cost linear in the plate length.
    """

    def build_masked_hashes(char_hashes: Column) -> Column:
        def mask_each_position(total_xor: Column) -> Column:
            return F.transform(
                char_hashes, lambda x, pos: F.xxhash64(pos, total_xor.bitwiseXOR(x))
            )

        return F.aggregate(
            char_hashes,
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseXOR(x),
            mask_each_position,
        )

    char_hashes = F.transform(
        F.split(plate, ""), lambda char, pos: F.xxhash64(pos, char)
    )
    return F.flatten(F.transform(F.array(char_hashes), build_masked_hashes))
