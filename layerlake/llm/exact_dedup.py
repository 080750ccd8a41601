"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and each distinct chunk gets an id that is verified
byte for byte. A document's manifest is its ordered list of chunk ids, so two texts are equal if
and only if their manifests are. Text is shuffled once, as bounded-size chunks deduplicated within
each task; later stages shuffle only ids.

Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    decode,
    encode,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from layerlake.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    null_to_empty,
    select_kept_documents,
)
from layerlake.operators.joins import null_safe_join
from layerlake.workspace import materialize

# Maps each byte to exactly one character, so a regex can match raw bytes.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A chunk ends at the first anchor after `min_bytes` and never exceeds `max_bytes`. An anchor is
    a sequence of `anchor_bytes` bytes whose position-dependent one-bit hashes are all 0, which
    occurs about once every 2 ** `anchor_bytes` positions in any writing system. Chunks are keyed
    by a hash of `hash_bits` bits; collisions affect performance but not correctness.
    """

    min_bytes: int = 2048
    max_bytes: int = 16_384
    anchor_bytes: int = 9
    hash_bits: int = 64

    def __post_init__(self):
        if not (
            0 < self.anchor_bytes <= self.min_bytes <= self.max_bytes
            and 0 < self.hash_bits <= 64
        ):
            raise ValueError(
                "Expected 0 < anchor_bytes <= min_bytes <= max_bytes and 0 < hash_bits <= 64."
            )

    def chunks(self, text: Column) -> Column:
        """Split `text` into an array of binary chunks. Empty text yields one empty chunk."""
        anchor = "".join(map(_anchor_char_class, range(self.anchor_bytes)))
        min_prefix = self.min_bytes - self.anchor_bytes
        max_prefix = self.max_bytes - self.anchor_bytes
        pattern = (
            rf"(?s).{{{min_prefix},{max_prefix}}}?{anchor}|.{{1,{self.max_bytes}}}|\A\z"
        )
        decoded_chunks = regexp_extract_all(
            decode(text.cast("binary"), _BYTE_PRESERVING_CHARSET), lit(pattern), 0
        )
        return transform(
            decoded_chunks, lambda chunk: encode(chunk, _BYTE_PRESERVING_CHARSET)
        )

    def name(self, chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - self.hash_bits)


def find_exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `doc_key`.

    Among identical texts, the document with the largest id is kept; null ids rank lowest.
    Null text equals empty text, and no normalisation is applied. Rows with the same id and text are
    one document, while different texts with the same id are separate documents. Texts are compared
    in full regardless of length, and empty input returns an empty result. Other columns are ignored.
    """
    manifests = materialize(
        _build_chunk_manifests(select_keyed_texts(docs, id_col, text_col), chunking),
        "recipes",
    )
    key = col(DOC_KEY)
    groups = manifests.groupBy("recipe").agg(
        F.max(struct(~key["lacks_id"], key))[DOC_KEY].alias("keeper"),
        count("*").alias("group_size"),
    )
    canonical_key = coalesce("keeper", key)
    return null_safe_join(
        manifests, groups.filter("group_size > 1"), ["recipe"], "left"
    ).select(
        key["id"].alias("doc_id"),
        canonical_key["id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == key).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        key,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one full row for each document that `find_exact_duplicates` keeps."""
    return select_kept_documents(
        docs,
        find_exact_duplicates(docs, chunking, id_col=id_col, text_col=text_col),
        id_col,
        text_col,
    )


def _anchor_char_class(position: int) -> str:
    """Build a regex character class matching about half of all byte values, different for each anchor position."""
    byte_values = [
        byte
        for byte in range(256)
        if sha256(bytes([position, byte])).digest()[0] % 2 == 0
    ]
    return "[" + "".join(rf"\x{byte:02x}" for byte in byte_values) + "]"


def _build_chunk_manifests(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's chunk manifest (`recipe`) and SHA-256 `digest`.

    A chunk id is the chunk's hash and its rank among the distinct chunks with that hash. Nearly
    all ranks are 0, so only collisions with a higher rank are materialized and joined back.
    """
    text = null_to_empty("text")
    chunks = (
        texts.withColumn("digest", unhex(sha2(text, 256)))
        .select(
            DOC_KEY,
            "digest",
            posexplode_outer(chunking.chunks(text)).alias("position", "chunk"),
        )
        .withColumn("name", chunking.name(col("chunk")))
    )
    collisions = (
        chunks.groupBy("name")
        .agg(collect_set("chunk").alias("chunks"))
        .filter(size("chunks") > 1)
    )
    collision_ranks = collisions.select(
        "name", posexplode(sort_array("chunks")).alias("rank", "chunk")
    ).filter("rank > 0")
    ranked_chunks = chunks.join(
        materialize(collision_ranks, "hash-clashes"), ["name", "chunk"], "left"
    )
    manifest_entry = struct("position", "name", coalesce("rank", lit(0)).alias("rank"))
    return ranked_chunks.groupBy(DOC_KEY, "digest").agg(
        sort_array(collect_set(manifest_entry)).alias("recipe")
    )
