"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator over the ``documents`` table.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the query is a DuckDB reference
implementation, written for clarity rather than scale. The tests compare each query against its reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantloss.llm import (
    collocations,
    host_rules,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    quality_classifier,
    sentence_pieces,
    substring_dedup,
    token_files,
)
from plantloss.llm.documents import (
    WORD_PATTERN,
    in_fold,
    read_documents,
    read_labels,
    text_or_empty,
    split_words,
)
from plantloss.llm.shingle_sets import SimilarityConfig
from plantloss.llm.tokenizing import (
    BYTE_LEVEL_VOCABULARY,
    PIECE_VOCABULARY,
    vocabulary_path,
)
from plantloss.sources import scratch

GOOD_QUALITY_SCORE = 0.3


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token files, read them back, and return a summary of each document."""
    output_dir = scratch.allocate_scratch_path(spark, "token_files")
    token_files.write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        vocabulary_path(BYTE_LEVEL_VOCABULARY),
        end_id=0,
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it is kept, given its source's rule violation rate."""
    evaluated_df = host_rules.apply_host_rules(read_documents(spark, data_dir))
    return evaluated_df.withColumn("broken_rules", F.array_join("broken_rules", ","))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_join.near_duplicate_classes(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=3, threshold=0.9)
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[at_word:at_word + 2], ' ')
        FOR at_word IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))]) AS shingles
    FROM split
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and return word counts and a hash of the rest."""
    deduped_df = substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir), substring_dedup.PassageDedupConfig(min_words=13)
    )
    normalised_text = F.concat_ws(" ", split_words(text_or_empty()))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


PASSAGE_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, with one fifth of the documents held out from training."""
    docs = _read_texts(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = quality_classifier.fit_quality_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    predicted = (F.col("score") >= GOOD_QUALITY_SCORE).cast("int").alias("predicted")
    scored_df = quality_classifier.score_quality(docs, model)
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and removal counts."""
    return line_dedup.remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", *line_dedup.COUNTS, "text"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the sequence and offset of each document piece."""
    pieces_df = packing.pack_documents(
        _read_texts(spark, data_dir), vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one quarter of the documents held out from training."""
    is_held_out = in_fold(4, 2)
    model = language_id.fit_language_model(
        read_documents(spark, data_dir).filter(~is_held_out)
    )
    predictions_df = language_id.identify_language(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = sentence_pieces.encode_pieces(
        _read_texts(spark, data_dir), vocabulary_path(PIECE_VOCABULARY), verify=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
        "round_trip",
        "token_ids",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 top-scoring collocations of two to five words that occur at least 100 times."""
    return collocations.find_collocations(read_documents(spark, data_dir), top=2000)


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), counts AS (
    SELECT lang, words[place:place + size - 1] AS phrase, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces), generate_series(1, 5) AS sizes (size)
    WHERE place + size - 1 <= len(words) GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT * FROM counts WHERE len(phrase) > 1
), inside AS (
    SELECT lang, phrase[head:tail] AS phrase, f
    FROM candidates, generate_series(1, 5) AS heads (head), generate_series(1, 5) AS tails (tail)
    WHERE head < tail AND tail <= len(candidates.phrase) AND tail - head + 1 < len(candidates.phrase)
), scored AS (
    SELECT whole.lang, array_to_string(whole.phrase, ' ') AS phrase, whole.f AS a, opening.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM candidates ANTI JOIN inside USING (lang, phrase, f)) whole
    JOIN counts opening ON opening.lang = whole.lang AND opening.phrase = whole.phrase[:k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.phrase = whole.phrase[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1) totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
"""


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
