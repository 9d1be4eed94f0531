"""Column expressions for parsing lines, tab-separated fields and record headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_cr(line: Column) -> Column:
    """Remove the single trailing CR left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def remove_line_breaks(text: Column | str) -> Column:
    """Remove every CR and LF from `text`."""
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))


def split_lines(text: Column | str) -> Column:
    """Split `text` into lines on LF, CRLF or CR. The final line terminator is optional."""
    lines = F.split(
        F.replace(
            F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
        ),
        "\n",
    )
    return F.slice(
        lines, 1, F.array_size(lines) - (F.element_at(lines, -1) == "").cast("int")
    )


def tsv_field(line: Column | str, n: int) -> Column:
    """Return field `n` (zero-based) of a tab-separated line, or null if the line has too few fields."""
    return F.get(F.split(line, "\t", n + 2), n)


def field_offset(line: Column | str, n: int) -> Column:
    """Return the number of characters before field `n`, or null if the line has too few fields."""
    offset = F.length(F.substring_index(line, "\t", n)) + 1 if n else F.lit(0)
    return F.when(tsv_field(line, n).isNotNull(), offset)


def seq_name(header: Column | str, keep_marker: bool = False) -> Column:
    """Return the name in a FASTA or FASTQ header, up to the first space. Tabs are not delimiters."""
    name_with_marker = F.substring_index(header, " ", 1)
    return name_with_marker if keep_marker else F.substr(name_with_marker, F.lit(2))


def seq_description(header: Column | str) -> Column:
    """Return everything after a header's first space, or null if it has no space."""
    space_pos = F.instr(header, " ")
    return F.when(space_pos > 0, F.substr(header, space_pos + 1))
