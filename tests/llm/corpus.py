"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import struct
import zlib
from functools import cache

from tokenizers import Tokenizer

from lotledger.llm.tables import SCHEMAS
from lotledger.llm.tokens import resolve_tokenizer_path
from tests.support import make_df

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or".split(),
    "de": "sch ung ein ber lich keit ge zu ä ö ü ß ver au".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "One  two\tthree\n",
    "no break  em\u0085next \x1cfile\x00nul",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x 日本語のテキスト 🙂🙂",
    "it's 'tis we'll x'd' <|endoftext|> a<b|c> #1 $2.50 *&%",
    "a\n\n b \n c  \n\nd\r\n a\na\na\r\n \n \n",
    "x" * 5000,
]


def generate_text(seed, num_words=120, lang="en"):
    """Generate random words of one to three syllables, weighting syllables by inverse rank."""
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(1, len(syllables) + 1)]
    word_syllables = (
        rng.choices(syllables, weights, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["qa", "qo", "qu"])
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, **overrides):
    """Build a three-partition documents DataFrame with IDs from 0. Keyword lists override columns."""
    rows = [
        {
            "doc_id": index,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
        }
        | {name: values[index] for name, values in overrides.items()}
        for index, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMAS["documents"], rows).repartition(3)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


@cache
def _load_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, name):
    """Return the token IDs from encoding the full text directly with the `tokenizers` library."""
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
