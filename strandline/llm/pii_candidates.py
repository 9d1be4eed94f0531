"""Generate candidate PII spans and extract numeric features from their format and context.

Generators favour recall, so their spans overlap and most are false positives. Each runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.llm.boosting import MAX_FEATURE_VALUE
from strandline.llm.corpus import DOC_KEY, DOC_KEY_TYPE

Span = tuple[int, int]

CONTEXT_CHARS = 40
ROWS_PER_BATCH = 10_000

# Maximum number of digit groups in a phone, card or ID number.
MAX_DIGIT_GROUPS = 7

# English, German, French and Spanish context keywords that typically precede each kind of PII.
CONTEXT_PATTERNS = {
    "email": "mail|contact|kontakt|courriel|correo|write to",
    "ip": r"\bip|host|client|login|address|adresse|dirección",
    "card": "card|visa|amex|karte|carte|tarjeta|account|konto|compte|cuenta",
    "phone": r"phone|\btel|tél|call|mobil|móvil|\bfax|handy|whatsapp|llam",
    "iban": "iban|account|konto|compte|cuenta|transfer|virement",
    "ssn": "ssn|social security|taxpayer",
    "birth": "born|birth|dob|geboren|geburt|née? le|naissance|nacid|nacimiento",
    "address": "lives|address|wohn|anschrift|adresse|habite|vive|dirección",
    "name": "name|signed|patient|contact|nom|llamo|appelle",
}
PII_KINDS = tuple(CONTEXT_PATTERNS)

# Keywords that precede a non-PII number, and units that follow one.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|tracking|serial|version|release|build|isbn|\bsku|ticket|total|price|section|published|updated"
    "|bestell|rechnung|commande|facture|pedido|factura"
)
UNIT_PATTERN = r"\A ?(?:[€£]|(?:usd|eur|km|kg|mb|ms|bytes|items|views)\b)"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_NUMBERS = re.compile(r"[0-9](?:[ ().\-/]{0,2}[0-9]){6,}+")
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_TITLE = (
    r"(?:Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? |[Nn]ame(?: is|:) |m'appelle |llamo "
)
_STREET = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b"
_WAY = r"(?:rue|avenue|boulevard) (?:de la |des? |du )?"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| dot |\.)"


class CandidateGenerator(NamedTuple):
    """A generator of candidate spans. The RE2 pattern `trigger` is a prefilter: `find` only runs on matching texts.

    A `base` generator matches a format strict enough that its spans are always reported.
    """

    kind: str
    trigger: str
    find: Callable[[str], Iterable[Span]]
    base: bool = False


def extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card number's check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    normalized = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
        % 97
    )


def _is_card(value: str) -> bool:
    return (
        14 <= len(digits := extract_digits(value)) <= 19 and luhn_remainder(digits) == 0
    )


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_ssn(value: str) -> bool:
    return bool(
        re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", extract_digits(value))
    )


_VALIDATORS = {
    "card": _is_card,
    "phone": _is_phone,
    "ip": _is_ip,
    "ssn": _is_ssn,
    "iban": lambda value: iban_remainder(value) == 1,
}


def _find_regex_spans(
    pattern: str, text: str, check: Callable[[str], bool] = bool
) -> Iterator[Span]:
    """Yield the spans of leftmost matches that pass `check`, using the capture group if the pattern has one."""
    return (
        match.span(match.lastindex or 0)
        for match in re.finditer(pattern, text)
        if check(match[0])
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield leftmost email spans by expanding outwards from each @. A single regex would be quadratic on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield start, min_start


def _find_digit_group_spans(fewest: int, most: int, text: str) -> Iterator[Span]:
    """Yield every run of consecutive digit groups with `fewest` to `most` digits, since numbers can be adjacent."""
    for match in _NUMBERS.finditer(text):
        groups = [group.span() for group in _DIGITS.finditer(text, *match.span())]
        for i, (start, _) in enumerate(groups):
            n_digits = 0
            for group_start, end in groups[i : i + MAX_DIGIT_GROUPS]:
                n_digits += end - group_start
                if fewest <= n_digits <= most:
                    prev_char = text[start - 1 : start]
                    yield start - (
                        prev_char == "+"
                        or (prev_char == "(" and ")" in text[start:end])
                    ), end


_NUMBER_TRIGGER = r"[0-9](?:[ ().\-/]*[0-9]){6}"
_DOTTED_QUAD_TRIGGER = r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"

GENERATORS = (
    CandidateGenerator("email", "@", _find_email_spans, base=True),
    CandidateGenerator(
        "ip",
        _DOTTED_QUAD_TRIGGER,
        partial(_find_regex_spans, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", check=_is_ip),
        base=True,
    ),
    CandidateGenerator(
        "card",
        _NUMBER_TRIGGER,
        partial(_find_regex_spans, r"[0-9](?:[ -]?[0-9])++", check=_is_card),
        base=True,
    ),
    CandidateGenerator(
        "phone",
        _NUMBER_TRIGGER,
        partial(_find_regex_spans, r"\+[0-9][ ().0-9-]+[0-9]", check=_is_phone),
        base=True,
    ),
    CandidateGenerator(
        "email",
        rf"{_AT}[\w-]+{_DOT}\w",
        partial(
            _find_regex_spans,
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        ),
    ),
    CandidateGenerator(
        "ip",
        r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f]",
        partial(
            _find_regex_spans,
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        ),
    ),
    CandidateGenerator(
        "card", _NUMBER_TRIGGER, partial(_find_digit_group_spans, 13, 19)
    ),
    CandidateGenerator(
        "phone", _NUMBER_TRIGGER, partial(_find_digit_group_spans, 7, 15)
    ),
    CandidateGenerator("ssn", _NUMBER_TRIGGER, partial(_find_digit_group_spans, 9, 9)),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        partial(
            _find_regex_spans,
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        ),
    ),
    CandidateGenerator(
        "birth",
        r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        partial(
            _find_regex_spans,
            r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}(?![0-9])",
        ),
    ),
    CandidateGenerator(
        "address",
        f" {_STREET}",
        partial(
            _find_regex_spans, rf"\b[0-9]{{1,5}} (?:{_CAPITALISED} ){{1,3}}{_STREET}"
        ),
    ),
    CandidateGenerator(
        "address",
        f"[0-9] {_WAY}",
        partial(_find_regex_spans, rf"\b[0-9]{{1,4}} {_WAY}{_CAPITALISED}"),
    ),
    CandidateGenerator(
        "address",
        r"(?:straße|weg|platz) [0-9]|Calle ",
        partial(
            _find_regex_spans,
            rf"\b(?:{_CAPITALISED}(?:straße|weg|platz)|Calle {_CAPITALISED}) [0-9]{{1,4}}\b",
        ),
    ),
    CandidateGenerator(
        "name", _TITLE, partial(_find_regex_spans, rf"\b(?:{_TITLE})({_CAPITALISED})")
    ),
    CandidateGenerator(
        "name",
        _TITLE,
        partial(
            _find_regex_spans, rf"\b(?:{_TITLE})({_CAPITALISED}[ -]{_CAPITALISED})"
        ),
    ),
)

_MATCH_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "base": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
        "checked": pa.bool_(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)
_CANDIDATE_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, kind string, base boolean, start int, end int, "
    "checked boolean, before string, value string, after string"
)


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span in `docs` (`doc_id`, `text`), without a shuffle.

    The output has the key `doc`, `kind`, `base`, `start` and `end` in code points, and the `features` array.
    """
    candidates = docs.selectExpr(f"{DOC_KEY} AS doc", "text").mapInArrow(
        _scan_batches, _CANDIDATE_SCHEMA
    )
    features = [
        F.least(feature.cast("int"), F.lit(MAX_FEATURE_VALUE)).cast("tinyint")
        for feature in _build_feature_columns()
    ]
    return candidates.select(
        "doc", "kind", "base", "start", "end", F.array(*features).alias("features")
    )


def _scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(
        row_indices: list[int], candidates: list[tuple]
    ) -> pa.RecordBatch:
        candidate_batch = pa.RecordBatch.from_struct_array(
            pa.array(candidates, _MATCH_TYPE)
        )
        return candidate_batch.add_column(
            0, "doc", batch["doc"].take(pa.array(row_indices, pa.int32()))
        )

    for batch in batches:
        texts, row_indices, candidates = batch["text"], [], []
        triggers = {generator.trigger for generator in GENERATORS}
        rows_by_trigger = {
            trigger: pc.indices_nonzero(pc.match_substring_regex(texts, trigger))
            for trigger in triggers
        }
        for generator in GENERATORS:
            for row_index in rows_by_trigger[generator.trigger].to_pylist():
                for candidate in _extract_matches_with_context(
                    generator, texts[row_index].as_py()
                ):
                    row_indices.append(row_index)
                    candidates.append(candidate)
                    if len(row_indices) == ROWS_PER_BATCH:
                        yield to_record_batch(row_indices, candidates)
                        row_indices, candidates = [], []
        yield to_record_batch(row_indices, candidates)


def _extract_matches_with_context(
    generator: CandidateGenerator, text: str
) -> Iterator[tuple]:
    validator = _VALIDATORS.get(generator.kind, bool)
    for start, end in generator.find(text):
        value = text[start:end]
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield generator.kind, generator.base, start, end, validator(
            value
        ), before, value, after


def _build_feature_columns() -> list[Column]:
    """Build feature columns for a candidate's kind, format, adjacent characters and context keywords."""

    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def group_length(pattern: str) -> Column:
        return F.length(F.regexp_extract("value", pattern, 1))

    def keyword_distance(keywords: str) -> Column:
        """Return the character distance from the last preceding keyword to the candidate, or null if there is none."""
        through_keyword = F.regexp_substr(
            F.lower("before"), F.lit(rf"(?s)\A.*(?:{keywords})")
        )
        return F.length(F.lower("before")) - F.length(through_keyword)

    preceding_chars = F.right("before", F.lit(3))
    format_patterns = (
        "[0-9]",
        "[0-9]+",
        r"\p{L}",
        " ",
        "-",
        r"\.",
        "/",
        ":",
        r"[(\[{]",
        r"\A\+",
        r"\A0",
        r"(?i)\bdot\b",
    )
    return [
        *(F.col("kind") == kind for kind in PII_KINDS),
        F.col("checked"),
        F.length("value"),
        *(count_matches("value", pattern) for pattern in format_patterns),
        *map(
            group_length,
            ("([0-9]+)", "[0-9]+[^0-9]+([0-9]+)", r"(?<![0-9])([0-9]++)\z"),
        ),
        F.right("value", F.lit(4)).rlike(r"(?i)\b(?:com|org|net|edu|de|fr|es|uk)\z"),
        *(
            preceding_chars.rlike(pattern)
            for pattern in (r"[\p{L}_]\z", r"[0-9][ ().\-/]{0,2}\z", r"[0-9][.\-/]\z")
        ),
        *(
            F.col("after").rlike(pattern)
            for pattern in (r"\A[\p{L}_@]", r"\A[ ().\-/]{0,2}[0-9]", r"\A[.\-/][0-9]")
        ),
        F.col("after").rlike(r"\A[ -]\p{Lu}"),
        F.lower("after").rlike(UNIT_PATTERN),
        *(count_matches(column, "[0-9]") for column in ("before", "after")),
        F.coalesce(
            *(
                F.when(F.col("kind") == kind, keyword_distance(keywords))
                for kind, keywords in CONTEXT_PATTERNS.items()
            )
        ),
        keyword_distance(NON_PII_CONTEXT_PATTERN),
    ]
