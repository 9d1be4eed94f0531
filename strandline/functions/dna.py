"""DNA column expressions. K-mers are encoded in base 4: A, C, G and T are 0 to 3, first base most significant."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# The IUPAC codes that have a complement, and their complements.
IUPAC_BASES = "ACGTRYKMBDHVacgtrykmbdhv"
COMPLEMENTS = "TGCAYRMKVHDBtgcayrmkvhdb"


def reverse_complement(seq: Column | str) -> Column:
    """Return the reverse complement of `seq`, preserving case."""
    return F.reverse(F.translate(seq, IUPAC_BASES, COMPLEMENTS))


def count_bases(seq: Column | str) -> Column:
    """Return the length of `seq` as a bigint, or 0 if it is null."""
    return F.coalesce(F.length(seq), F.lit(0)).cast("long")


def split_into_tiles(seq: Column | str, n_bases: int) -> Column:
    """Split `seq` into an array of consecutive tiles of `n_bases`. The last tile may be shorter."""
    return F.regexp_extract_all(seq, F.lit(f"(?s).{{1,{n_bases}}}"), 0)


def count_letters(seq: Column | str, letters: str) -> Column:
    """Count the characters of `seq` that are in `letters`, ignoring case."""
    return F.length(
        F.regexp_replace(seq, f"[^{letters.upper()}{letters.lower()}]+", "")
    )


def encode_kmer(kmer: Column | str) -> Column:
    """Encode `kmer` as an integer, or return null if it has a character other than ACGT (case-insensitive)."""
    digits = F.translate(kmer, "ACGTacgt", "01230123")
    return F.when(
        F.regexp_like(kmer, F.lit(r"\A[ACGTacgt]+\z")),
        F.conv(digits, 4, 10).cast("long"),
    )


def decode_kmer(code: Column | str, k: int) -> Column:
    """Decode `code` into an upper-case k-mer."""
    # A lookup table decodes four bases per byte; string-based radix conversion is several times slower.
    byte_to_bases = F.split(
        F.lit(" ".join(map("".join, product("ACGT", repeat=4)))), " "
    )
    code_bytes = (
        F.shiftright(code, shift).bitwiseAND(255).cast("int")
        for shift in reversed(range(0, 2 * k, 8))
    )
    return F.right(F.concat(*(byte_to_bases[byte] for byte in code_bytes)), F.lit(k))


def hash_kmer_code(code: Column, k: int) -> Column:
    """Apply an invertible hash to a k-mer code, so poly-A runs are no more likely to be seeds than other k-mers."""
    mask = 4**k - 1

    def xor_shift(value: Column, bits: int) -> Column:
        return value.bitwiseXOR(F.shiftright(value, bits))

    x = (F.bitwise_not(code) + F.shiftleft(code, 21).bitwiseAND(mask)).bitwiseAND(mask)
    x = (xor_shift(x, 24) * 265).bitwiseAND(mask)
    x = xor_shift((xor_shift(x, 14) * 21).bitwiseAND(mask), 28)
    return (x + F.shiftleft(x, 31).bitwiseAND(mask)).bitwiseAND(mask)


def canonical_kmer_hash(kmer: Column | str, k: int) -> Column:
    """Return a hash that is the same for a k-mer and its reverse complement.

    The result is null if `kmer` cannot be a seed: its length is not `k`, it has a character other than
    ACGT, or it equals its own reverse complement and so has no defined strand.
    """
    forward = encode_kmer(kmer)
    reverse = encode_kmer(reverse_complement(kmer))
    canonical = F.when(
        (F.length(kmer) == k) & (forward != reverse), F.least(forward, reverse)
    )
    # The lambda binds the code once; the hash would otherwise repeat its expression 32 times.
    return F.transform(F.array(canonical), lambda code: hash_kmer_code(code, k))[0]
