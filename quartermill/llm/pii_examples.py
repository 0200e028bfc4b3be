"""Generate labelled PII training data by injecting synthetic PII and hard negatives into an unlabelled corpus.

This teaches the tagger what non-PII text looks like in this corpus, as well as formats the regex patterns do not cover.
"""

import math
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermill.llm.columns import make_batch_udf, text_or_empty, with_struct_fields
from quartermill.llm.pii_patterns import SPANS_SCHEMA, Span, pattern_spans
from quartermill.llm.skew import sample_by_hash
from quartermill.sources.scratch import materialize

EXAMPLE_LENGTH = 80

# Value templates for each PII kind; the None key holds hard negatives. Placeholders: # is a digit, N a number up to
# 255, H a group of hexadecimal digits, W a word and S a top-level domain.
VALUE_TEMPLATES = {
    "email": (
        *("W@W.S", "W.W##@W#.W.S", "W_W@W-W.S", "W @ W.S"),
        *("W [at] W [dot] S", "W.W(at)W(dot)S", "W##[at]W.S", "W (at) W.S"),
    ),
    "ip": (
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "N.N.N[.]N",
        "2001:H:H:H:H:H:H:H",
        "2a0#:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        *("################", "#### #### #### ####", "####-####-####-####"),
        *("####.####.####.####", "#### ###### #####"),
    ),
    "phone": (
        *(
            "+# (###) ###-####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
        ),
        *("0## #### ####", "0# ## ## ## ##", "0###/#######", "(0##) #### ####"),
    ),
    None: (
        *(
            "N",
            "####",
            "##########",
            "N.##",
            "N,###,###",
            "N ### ### ###",
            "$N.##",
            "N%",
            "N-N",
            "(####)",
            "N N N N",
        ),
        *(
            "20##-##-##",
            "##/##/####",
            "##.##.####",
            "##:##:##",
            "20##-##-## ##:##",
            "19##-20##",
            "978-#-###-#####-#",
        ),
        *(
            "vN.#.#",
            "N.######, N.######",
            "HHHHHHHH",
            "HH-H-H-H-HHH",
            'W = "HHHHHH"',
            "W##",
            "@W",
            "W::W",
        ),
        *("www.W.S", "https://W.S/W", "W at W", "(W)", "[W]"),
    ),
}


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 8_000, text_col: str = "text"
) -> DataFrame:
    """Generate about ``num_examples`` rows of ``text`` and ``spans`` from random excerpts of at most as many documents.

    Regex matches already present in an excerpt are also labelled. Returns no rows if the input has no text.
    """
    text = text_or_empty(text_col)
    start = (
        F.pmod(F.xxhash64(text), F.greatest(F.length(text) - EXAMPLE_LENGTH, F.lit(1)))
        + 1
    )
    excerpt = F.struct(
        F.substring(text, start.cast("int"), EXAMPLE_LENGTH).alias("excerpt")
    )
    excerpts = (
        with_struct_fields(docs, excerpt).select("excerpt").filter("excerpt != ''")
    )
    excerpts = materialize(
        sample_by_hash(excerpts, F.xxhash64("excerpt"), num_examples, docs.count()),
        "excerpts",
    )
    num_variants = math.ceil(num_examples / max(excerpts.count(), 1))

    def inject_batch(batch: pa.Array) -> list[list]:
        return [
            [
                [_inject_value(excerpt, variant) for variant in range(num_variants)]
                for excerpt in batch.to_pylist()
            ]
        ]

    inject_udf = make_batch_udf(
        inject_batch, f"examples array<struct<text:string,spans:{SPANS_SCHEMA}>>"
    )
    return materialize(
        with_struct_fields(excerpts, inject_udf("excerpt")).select(
            F.inline("examples")
        ),
        "planted-examples",
    )


def _inject_value(excerpt: str, variant: int) -> tuple[str, list[Span]]:
    """Insert a synthetic value at a word boundary; return the text, truncated to ``EXAMPLE_LENGTH``, and its spans."""
    rng = random.Random(f"{variant} {excerpt}")
    kind = rng.choice([*VALUE_TEMPLATES, None])
    value = re.sub(
        "[#NHWS]",
        lambda match: _fill_placeholder(match[0], rng),
        rng.choice(VALUE_TEMPLATES[kind]),
    )
    prefix = excerpt[: max(EXAMPLE_LENGTH - len(value), 0)]
    pos = rng.choice([0, *(space.end() for space in re.finditer(r"\s", prefix))])
    text = (
        excerpt[:pos]
        + value
        + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        + excerpt[pos:]
    )[:EXAMPLE_LENGTH]
    spans = [
        span
        for span in pattern_spans(text)
        if span.end <= pos or span.start >= pos + len(value)
    ]
    return text, [*spans, Span(kind, pos, pos + len(value))] if kind else spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "W":
        return "".join(
            rng.choices(string.ascii_lowercase + "aeinorst" * 3, k=rng.randint(3, 9))
        )
    if placeholder == "H":
        return f"{rng.getrandbits(rng.choice([8, 12, 16, 16])):x}"
    if placeholder == "S":
        return rng.choice(["com", "org", "net", "edu", "de", "fr", "es", "io"])
    return str(rng.randrange(10 if placeholder == "#" else 256))
