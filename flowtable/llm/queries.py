"""Predefined queries that run each operator on a full table, plus DuckDB SQL for the columns expressible in SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtable.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from flowtable.llm.columns import sanitize_text
from flowtable.llm.html_extraction import extract_main_text, fit_block_weights
from flowtable.llm.impact_search import build_index, quantize, search
from flowtable.llm.language_id import fit_language_identifier, identify_languages
from flowtable.llm.licence_templates import STANDARD_TEMPLATES
from flowtable.llm.licences import scan_licences
from flowtable.llm.lm_scoring import score_texts, train_language_model
from flowtable.llm.minhash import MinHash
from flowtable.llm.near_duplicates import group_near_duplicates
from flowtable.llm.packing import pack_documents
from flowtable.llm.piece_lattice import PieceLattice
from flowtable.llm.quality import evaluate_quality
from flowtable.llm.sentence_pieces import encode_pieces, with_decoded
from flowtable.llm.token_counts import count_tokens, line_sections
from flowtable.queries.tables import get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 1

# The three most common short notices, which the licence report also counts separately.
_BASE_NOTICES = ("under the MIT License", "Apache License, Version 2", "CC BY-NC")


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the 'documents', 'embeddings' or 'pages' table from ``sf_dir``."""
    return spark.read.parquet(get_table_path(sf_dir, table_name))


def _documents_with_fold(
    spark: SparkSession, sf_dir: str, num_folds: int, held_out_fold: int
) -> DataFrame:
    """Read the documents and add a ``held_out`` flag. A null id gives a null flag, excluding the row from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % num_folds
    return read_table(spark, sf_dir, "documents").withColumn(
        "held_out", fold == held_out_fold
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on four of five folds."""
    docs = _documents_with_fold(spark, sf_dir, 5, 0)
    return identify_languages(
        docs,
        fit_language_identifier(docs.filter("NOT held_out")),
        keep=("doc_id", "held_out"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a hidden Markov language model trained on six of seven folds."""
    docs = _documents_with_fold(spark, sf_dir, 7, 2)
    return score_texts(
        docs,
        train_language_model(docs.filter("NOT held_out")),
        keep=("doc_id", "held_out"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate document quality using fixed rules and outlier detection within each language and source."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of the three most common short notices."""
    template_ids = [
        index
        for index, template in enumerate(STANDARD_TEMPLATES)
        if template.wording in _BASE_NOTICES
    ]
    base_notices = F.filter(
        "notices", lambda notice: notice["template"].isin(template_ids)
    )
    return scan_licences(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        _joined(base_notices["label"]).alias("base_labels"),
        _joined(F.col("labels")).alias("labels"),
        "score",
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens, returning each piece's ids and their checksum."""
    pieces = pack_documents(
        docs, ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_FILE)), END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and report the position of each piece."""
    return pack_for_training(read_table(spark, sf_dir, "documents")).drop("ids")


def tokens_per_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the byte-level BPE tokens in each line of every document."""
    bpe = ByteBpe.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    return count_tokens(read_table(spark, sf_dir, "documents"), bpe, line_sections())


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding, ranked by inner product after quantization."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return search(build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and check whether its text round-trips through decoding."""
    lattice = PieceLattice(resolve_tokenizer_path(PIECE_MODEL_FILE))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", F.xxhash64(sanitize_text("text")).alias("digest")
    )
    encoded = encode_pieces(docs, lattice, keep=("doc_id", "digest"))
    return encoded.withColumn("pieces", with_decoded("ids", lattice)).selectExpr(
        "doc_id",
        "n_chunks",
        "bigint(size(pieces.ids)) AS n_tokens",
        "pieces.ids",
        "xxhash64(pieces.text) = digest AS round_trip",
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page using a block classifier fitted on the pages' markup."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_block_weights(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# DuckDB has no built-in crc32, so the function must be registered on the connection.
WORD_FREQUENCY_SCORES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '') AS tokens
    FROM documents
),
tokens AS (SELECT doc, doc_id, held_out, unnest(tokens) AS token FROM docs),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
       (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc, doc_id, held_out
"""

TEXT_STATISTICS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
repeats AS (
    SELECT doc, place
    FROM (
        SELECT doc, place,
               list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM words
    )
    WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc, run) > 1
),
covered AS (
    SELECT doc, count(DISTINCT word) AS n
    FROM (SELECT doc, unnest(range(place, place + 5)) AS word FROM repeats)
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc)
"""

SHORT_NOTICES_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM docs),
runs AS (
    SELECT doc, place, string_agg(word || ' ', '') OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
places AS (
    SELECT doc, place, label
    FROM runs JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
    ) AS phrases (phrase, label) ON starts_with(run, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc)
GROUP BY doc, doc_id, len(words)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""
