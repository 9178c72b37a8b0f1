"""Predefined `(spark, data_dir)` queries that run the text operators over full tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, crc32, expr, lower, lpad, sha2

from shelftrail.execution import new_temp_path
from shelftrail.llm.bpe import ByteLevelBpe
from shelftrail.llm.columns import words
from shelftrail.llm.mixing import MixConfig, explode_copies, plan_mix
from shelftrail.llm.quality import evaluate_quality
from shelftrail.llm.simhash import simhash_groups
from shelftrail.llm.substring_dedup import remove_repeated_windows
from shelftrail.llm.suffix_dedup import remove_repeated_passages
from shelftrail.llm.token_shards import write_token_shards
from shelftrail.llm.warc import archive_pages, index_pages
from shelftrail.sources.declared import source_path

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
END_ID = 2
CAPTURED_AT = datetime(2024, 2, 1)

WORDS_SQL = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `conversations` table."""
    return spark.read.parquet(source_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics and whether it passes the quality rules.

    `base_failed` flags documents that are too short or consist mostly of repeated n-grams.
    """
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


QUALITY_VERDICTS_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS body, words,
            [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
        FROM ({WORDS_SQL})
    ),
    phrases AS (
        SELECT doc_id, start, array_to_string(words[start:start + 2], ' ') AS phrase
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM texts)
    ),
    repeats AS (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place) AS n_covered
        FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeats) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        NOT base_failed AND 4 * n_symbols <= n_words AND 2 * n_dup_lines <= len(lines)
            AND 2 * len(regexp_extract_all(body, '\p{{Lu}}')) <= word_chars
            AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
    FROM texts LEFT JOIN covered USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents using a suffix array, and summarize the removals."""
    return _summarize_removals(remove_repeated_passages(_read_texts(spark, data_dir)))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents using window counts, and summarize the removals."""
    return _summarize_removals(remove_repeated_windows(_read_texts(spark, data_dir)))


REMOVED_WORDS_SQL = f"""
    WITH texts AS ({WORDS_SQL}),
    windows AS (
        SELECT doc_id, start, array_to_string(words[start:start + 49], ' ') AS passage
        FROM (SELECT doc_id, words, unnest(range(1, len(words) - 48)) AS start FROM texts)
    ),
    repeats AS (
        SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
    ),
    removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
        )
        ANTI JOIN removed USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept_text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents as token shards and return each one's offset, token count and checksum."""
    shards = write_token_shards(
        _read_texts(spark, data_dir), new_temp_path(spark, "tokens"), END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, across all copies."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    last_copies = explode_copies(plan, keep_unused=True).filter("copy = copies")
    return last_copies.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copy AS taken"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids and decoded bytes."""
    encoded = with_round_trip(_read_texts(spark, data_dir), ByteLevelBpe(spark))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def with_round_trip(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Encode documents and add digests of the ids (`ids_sha256`) and bytes (`decoded_sha256`)."""
    digests = {
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return tokenizer.round_trip(docs).withColumns(digests).drop("packed_ids", "decoded")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as WARC records and return an index of the reconstructed records."""
    pages = read_table(spark, data_dir, "pages")
    return index_pages(
        archive_pages(pages, new_temp_path(spark, "warc"), CAPTURED_AT).records()
    )


PAGE_REVISITS_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes,
        if(page_id = response, 'response', 'revisit') AS record_type,
        nullif(response, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
            max(page_id) OVER (PARTITION BY payload) AS response
        FROM pages
    )
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _summarize_removals(deduplicated: DataFrame) -> DataFrame:
    text_digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )
