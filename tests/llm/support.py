"""Small test corpora and models. All texts, names and numbers here are synthetic."""

import random
import re
import struct
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.piece_model import BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from riskloom.sources.tables import create_local_df

# Maps each language to its common words and the syllables used to generate other words.
LANGUAGES = {
    "en": (
        "the of and to a in is that for it".split(),
        "th er on an ing ly sh ble ed wh".split(),
    ),
    "de": (
        "der die und den von zu das mit".split(),
        "ung keit sch ei pf tz ä ö ver ß".split(),
    ),
    "fr": (
        "de la le et les des un du une pour".split(),
        "eau oi ment é è ê ç aux que ier".split(),
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "  three padded words  ",
    "a b c d",
    "no\u00a0break\u2003and\x1cother\x85gaps stay inside words",
    "\ufeff😀 İstanbul ÄÖÜ ǅ 中文 e\u0301 \x00 end\n",
    "12 345 !?",
    "<s> </s> <unk> <0x41>",
    "line\nline\n\n \n \nline\r\nline",
    "a" + " " * 47 + "b" + " " * 15,
    "again " * 30,
]


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate synthetic sentences whose common words follow Zipf's law."""
    rng, (common_words, syllables) = random.Random(seed), LANGUAGES[lang]
    weights = [1 / rank for rank in range(1, len(common_words) + 1)]

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(common_words, weights)[0]
        return "".join(rng.choices(syllables, k=rng.randint(2, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_corpus(
        spark, [(doc_id, text, lang) for doc_id, text in enumerate(texts)]
    )


def make_corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang) rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string, lang string")


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns whose names collide with output or internal columns, or contain a dot."""
    internal_names = (
        "row",
        "key",
        "document",
        "others",
        "count",
        "label",
        "root",
        "_salt",
        "a.b",
    )
    map_col = F.create_map(F.lit(1), F.lit(2))
    return df.select("*", *(map_col.alias(name) for name in (*internal_names, *names)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_piece_model(
    scores: Mapping[str, float],
    model_type: int = UNIGRAM,
    byte_fallback: bool = True,
    add_dummy_prefix: bool = True,
    remove_extra_whitespaces: bool = False,
    normaliser: bytes = b"",
) -> PieceModel:
    """Build a SentencePiece model from the given pieces by encoding its protobuf field by field."""
    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [(piece, score, NORMAL) for piece, score in scores.items()]
    proto = b"".join(
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + _encode_field(3, piece_type),
        )
        for piece, score, piece_type in entries
    )
    proto += _encode_field(
        2, _encode_field(3, model_type) + _encode_field(35, byte_fallback)
    )
    whitespace_options = (
        _encode_field(3, add_dummy_prefix)
        + _encode_field(4, remove_extra_whitespaces)
        + _encode_field(5, True)
    )
    proto += _encode_field(3, normaliser + whitespace_options)
    return PieceModel.parse(proto)


def _encode_field(field_number: int, value: int | bytes) -> bytes:
    if isinstance(value, bytes):
        return _encode_varint(field_number * 8 + 2) + _encode_varint(len(value)) + value
    return _encode_varint(field_number * 8) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
