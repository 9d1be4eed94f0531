"""Generate synthetic training data for corpora without PII annotations.

Synthetic PII and hard negatives (non-PII values that resemble it) are inserted between words from the corpus. The
model therefore learns corpus-specific context, and nobody has to read or store real PII to train it.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.corpus import DOC_KEY, filter_by_keys
from strandline.llm.pii_candidates import extract_digits, iban_remainder, luhn_remainder
from strandline.runtime import materialize, get_parallelism

EXAMPLES_PER_DOCUMENT = 24

# Placeholders: # is a digit, % a number up to 255, ~ a hexadecimal digit, _ a word and ^ a capitalised word.
# Each kind maps to (unambiguous templates, templates that need a context cue, context cues).
PII_TEMPLATES = {
    "email": (
        (
            "_._@_.com",
            "_ [at] _ [dot] org",
            "_._(at)_.de",
            "_## at _ dot com",
            "_{at}_{dot}net",
            "_ @ _.fr",
        ),
        ("_ at _.com",),
        ("e-mail: ", "contact ", "write to ", "reach us at ", "correo ", "courriel : "),
    ),
    "ip": (
        (
            "%.%.%.%",
            "2~~~:~~~~:~~:~~~~:~~~:~~~~:~~~~:~~~~",
            "fe80::~~~~:~~~:~~~~:~~~~",
            "2~~~:~~~::~~",
        ),
        (),
        ("IP ", "login from ", "client ", "host=", "the machine at "),
    ),
    "card": (
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
        ("3##############", "4############", "###################"),
        (
            "card ",
            "Visa: ",
            "card number ",
            "Kreditkarte ",
            "carte n° ",
            "tarjeta ",
            "account ",
        ),
    ),
    "phone": (
        (
            *(
                "+1 (###) ###-####",
                "+## ### #######",
                "+## # ## ## ## ##",
                "+###########",
                "(###) ###-####",
            ),
            *(
                "###-###-####",
                "###.###.####",
                "0# ## ## ## ##",
                "0###/#######",
                "0## #### ####",
                "00## ### #######",
            ),
        ),
        ("##########", "###-####", "### ### ###", "0### ######"),
        (
            "phone: ",
            "Tel. ",
            "call me on ",
            "mobile ",
            "fax ",
            "Telefon ",
            "tél. ",
            "teléfono: ",
        ),
    ),
    "iban": (
        (
            "DE## #### #### #### #### ##",
            "DE" + "#" * 20,
            "FR## #### #### #### #### #### ###",
            "GB##WEST" + "#" * 14,
        ),
        (),
        ("IBAN ", "account: ", "transfer to ", "Konto ", "cuenta "),
    ),
    "ssn": (
        ("1##-##-####", "4##-##-####"),
        ("2########", "5## ## ####"),
        ("SSN ", "social security number: "),
    ),
    "birth": (
        (),
        ("19##-0#-1#", "1#.0#.19##", "#/2#/19##", "2#/0#/200#"),
        ("born ", "date of birth: ", "DOB ", "geboren am ", "née le ", "nacido el "),
    ),
    "address": (
        (
            "### ^ Street",
            "## ^ ^ Road",
            "#### ^ Ave",
            "^straße ##",
            "^weg #",
            "## rue de ^",
            "Calle ^ ##",
        ),
        (),
        ("lives at ", "address: ", "wohnt in der ", "habite au ", "vive en "),
    ),
    "name": (
        (),
        ("^ ^", "^-^", "^"),
        (
            "Mr. ",
            "Ms ",
            "Dr. ",
            "Frau ",
            "Herr ",
            "Mme ",
            "Sr. ",
            "my name is ",
            "me llamo ",
        ),
    ),
}

# Negative examples: (unambiguous templates, templates that look like PII without a context cue, context cues).
NON_PII_TEMPLATES = (
    (
        *(
            "20##-0#-1#",
            "1#.0#.20##",
            "#/2#/20##",
            "20##-0#-1# 1#:3#:0#",
            "19##-20##",
            "#.##.#",
            "1#########",
        ),
        *(
            "#######",
            "########",
            "#########",
            "1############",
            "#.#######",
            "#." + "#" * 16,
            "##.###### ##.######",
        ),
        *(
            "# ### ### ### €",
            "##.###.### km",
            "978-#-####-####-#",
            "## ### # #### ## ###",
            "20## 20## 20## 20## 20##",
        ),
        *(
            "# # # # # # # # #",
            "~" * 32,
            "~" * 40,
            "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
            "~~:~~:~~:~~:~~:~~",
        ),
        *(
            "AB##~~~~########",
            "XK## #### ####",
            "_ at _.com",
            "_ at _._",
            "_################_",
            "1#:##:##",
        ),
    ),
    (
        "################",
        "####-####-####-####",
        "###-###-####",
        "###-##-####",
        "###############",
        "### ### ###",
    ),
    (
        *(
            "order ",
            "invoice no. ",
            "tracking number: ",
            "serial ",
            "build ",
            "ISBN ",
            "SKU ",
            "ticket #",
        ),
        *("Bestellnummer ", "commande n° ", "pedido "),
    ),
)

# Share of card numbers left with a random check digit. Mistyped card numbers are common and are still PII.
TYPO_RATE = 0.3

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_EXAMPLE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": _SPANS_TYPE}
)


def generate_synthetic_examples(
    docs: DataFrame, max_docs: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate annotated texts (`doc_id`, `text`, `spans`) from up to `max_docs` documents, sampled by hash.

    Smaller corpora yield more examples per document, so the total does not depend on corpus size. Words containing
    a digit or an @ are excluded from the context, since they could be unlabelled PII.
    """
    keys = docs.selectExpr(f"{DOC_KEY} AS doc")
    sampled_keys = keys.orderBy(F.xxhash64("doc", F.lit(seed))).limit(max_docs)
    sample = filter_by_keys(
        docs.select("doc_id", "text"), sampled_keys, "semi"
    ).distinct()
    sample = materialize(
        sample.selectExpr(
            f"xxhash64(doc_id, text, {seed}) AS draw", "nvl(text, '') AS text"
        )
    )
    n_per_doc = EXAMPLES_PER_DOCUMENT * max_docs // max(sample.count(), 1)

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc in (row for batch in batches for row in batch.to_pylist()):
            rng, words = random.Random(doc["draw"]), re.findall(
                r"(?<!\S)[^\s0-9@]{1,30}\s", doc["text"]
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(
                    [_generate_example(words, rng) for _ in range(n_per_doc)],
                    _EXAMPLE_TYPE,
                )
            )

    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
    return materialize(
        sample.repartition(get_parallelism(docs.sparkSession), "draw").mapInArrow(
            generate_batches, schema
        )
    )


def _generate_example(
    words: list[str], rng: random.Random
) -> tuple[int, str, list[tuple[str, int, int]]]:
    """Insert one synthetic value, or occasionally two adjacent values, into a short excerpt of a document."""
    insert_at = rng.randint(0, len(words))
    text = "".join(words[max(insert_at - rng.randint(0, 10), 0) : insert_at])
    spans = []
    for _ in range(rng.choice((1, 1, 1, 2))):
        kind = (
            rng.choice([*PII_TEMPLATES, "phone", "card"])
            if rng.random() < 0.55
            else None
        )
        unambiguous, ambiguous, cues = (
            PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES
        )
        template = rng.choice(unambiguous + ambiguous)
        if template in ambiguous or rng.random() < 0.4:
            text += rng.choice(cues)
        value = _with_check_digits(kind, _fill_template(template, rng), rng)
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
    return (
        rng.getrandbits(63),
        text + "".join(words[insert_at : insert_at + rng.randint(0, 10)]),
        spans,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: str(rng.randrange(256)),
        "~": lambda: rng.choice("0123456789abcdef"),
        "_": random_word,
        "^": lambda: random_word().capitalize(),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _with_check_digits(kind: str | None, value: str, rng: random.Random) -> str:
    if kind == "card" and rng.random() >= TYPO_RATE:
        return f"{value[:-1]}{-luhn_remainder(extract_digits(value[:-1]) + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return value
