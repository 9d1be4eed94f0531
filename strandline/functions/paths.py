"""Column expressions for file names and extension-based format detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions for each sequence format. Matching is case-sensitive.
FASTA_EXTENSIONS = ("fa", "fasta", "fna")
FASTQ_EXTENSIONS = ("fastq", "fq")

# Keeps generated names under the 255-byte file system limit.
MAX_NAME_LENGTH = 200


def file_name(path: Column | str) -> Column:
    """Return the part of `path` after the last slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension, if it has one."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def sanitize_file_name(name: Column | str) -> Column:
    """Replace non-portable characters and any trailing underscore (Spark may skip such files); truncate from the left."""
    return F.right(
        F.regexp_replace(name, r"[^A-Za-z0-9._]|_\z", "-"), F.lit(MAX_NAME_LENGTH)
    )


def is_gzip(path: Column | str) -> Column:
    """Return whether `path` ends in `.gz`."""
    return F.endswith(path, F.lit(".gz"))


def to_plain_text_path(path: Column | str) -> Column:
    """Append `.txt` unless `path` has a FASTA or FASTQ extension, so Spark applies no compression codec to the file."""
    has_known_extension = F.regexp_like(
        path, F.lit(rf"\.({'|'.join(FASTA_EXTENSIONS + FASTQ_EXTENSIONS)})\z")
    )
    return F.concat(path, F.when(has_known_extension, "").otherwise(".txt"))


def detect_sequence_format(path: Column | str) -> Column:
    """Return 'fasta' or 'fastq' based on the extension of `path`, or null if unknown. Gzip files default to FASTQ."""
    # Avoid a regex: a scan that filters files by format evaluates this expression for every line.
    extension, double_extension = (
        F.substring_index(F.concat(F.lit("/"), path), ".", -n) for n in (1, 2)
    )
    is_fasta = extension.isin(*FASTA_EXTENSIONS) | double_extension.isin(
        *(f"{ext}.gz" for ext in FASTA_EXTENSIONS)
    )
    return F.when(is_fasta, "fasta").when(
        extension.isin(*FASTQ_EXTENSIONS, "gz"), "fastq"
    )


def detect_decompressed_format(path: Column | str) -> Column:
    """Return the format of a decompressed file, defaulting to FASTQ as its original `.gz` name would have."""
    return F.coalesce(detect_sequence_format(path), F.lit("fastq"))
