"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state exactly.

Each constant computes one report over the input tables registered as views
under their names (reviews, businesses, lexicon, run_grids). They are written
independently of the Spark code, row by row with joins and list functions,
and serve as its reference in tests.
"""

from __future__ import annotations

# Spark ML's default English stop-word list, in its own order.
STOP_WORDS_SQL = """[
    'i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself',
    'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its',
    'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom',
    'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being',
    'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but',
    'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about',
    'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to',
    'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then',
    'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few',
    'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so',
    'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll',
    'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d',
    'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re',
    'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t',
    'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t',
    'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s',
    'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s',
    'why''s', 'would'
]"""

TOKENS = "coalesce(regexp_extract_all(lower(text), '[a-z0-9_]{4,}'), []::VARCHAR[])"
FILTERED = f"list_filter({TOKENS}, lambda t: NOT list_contains({STOP_WORDS_SQL}, t))"
SPLIT = ("CASE WHEN ('0x' || substr(md5('1:' || coalesce(review_id, '')), 1, 8))::BIGINT / 4294967296.0 < 0.8 "
         "THEN 'train' ELSE 'test' END")
RULE_TAG = ("CASE WHEN regexp_matches(token, '^[0-9]+$') THEN 'CD' WHEN suffix(token, 'ly') THEN 'RB' "
            "WHEN suffix(token, 'ing') THEN 'VBG' WHEN suffix(token, 'ed') THEN 'VBD' "
            "WHEN suffix(token, 'ble') OR suffix(token, 'ous') OR suffix(token, 'ful') OR suffix(token, 'ive') "
            "THEN 'JJ' ELSE 'NN' END")

LEXICON_SQL = """
SELECT w AS word, min(t) AS tag
FROM (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w,
             upper(regexp_replace(tag, '^\\s+|\\s+$', '', 'g')) AS t
      FROM lexicon)
WHERE w <> '' AND t <> ''
GROUP BY w
"""


def nouns_ctes(placeholder: bool = True, source: str = "reviews") -> str:
    """CTEs base(rid, review columns, tokens, split) and docs(rid, ..., nouns) over the review rows of ``source``."""
    empty = "['na']" if placeholder else "[]::VARCHAR[]"
    return f"""
lex AS ({LEXICON_SQL}),
base AS (SELECT row_number() OVER () AS rid, review_id, user_id, business_id, stars, date, loaded_at,
                {FILTERED} AS tokens, {SPLIT} AS split
         FROM {source}),
ex AS (SELECT rid, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM base),
tagged AS (SELECT rid, pos, token, coalesce(lex.tag, {RULE_TAG}) AS tag
           FROM ex LEFT JOIN lex ON ex.token = lex.word),
noun_lists AS (SELECT rid, list(token ORDER BY pos) AS nouns FROM tagged WHERE tag LIKE '%NN%' GROUP BY rid),
docs AS (SELECT base.*, CASE WHEN len(tokens) = 0 THEN {empty} ELSE coalesce(noun_lists.nouns, []::VARCHAR[]) END
                AS nouns
         FROM base LEFT JOIN noun_lists USING (rid)),
vocab AS (SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index, term,
                 count(*)::BIGINT AS term_count
          FROM (SELECT unnest(nouns) AS term FROM docs WHERE split = 'train')
          GROUP BY term)
"""


REVIEW_TEXT_SQL = "SELECT review_id, coalesce(text, 'an') AS text FROM reviews"

REVIEW_TOKENS_SQL = f"SELECT review_id, {TOKENS} AS tokens FROM reviews"

REVIEW_TOKENS_UNICODE_SQL = ("SELECT review_id, coalesce(regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}_]{4,}'), "
                             "[]::VARCHAR[]) AS tokens FROM reviews")

REVIEW_STOP_WORDS_REMOVED_SQL = f"SELECT review_id, {FILTERED} AS tokens FROM reviews"

LEXICON_LOAD_SQL = LEXICON_SQL

REVIEW_TOKEN_TAGS_SQL = f"""
WITH {nouns_ctes()}
SELECT base.review_id, (tagged.pos - 1)::INT AS position, tagged.token, tagged.tag
FROM tagged JOIN base USING (rid)
"""

REVIEW_NOUNS_SQL = f"WITH {nouns_ctes()} SELECT review_id, nouns FROM docs"

SQL_TOPIC_FUNCTIONS_SQL = f"WITH {nouns_ctes(placeholder=False)} SELECT review_id, nouns FROM docs"

CORPUS_SPLIT_SQL = f"SELECT review_id, {SPLIT} AS split FROM reviews"

TRAINING_VOCABULARY_SQL = f"WITH {nouns_ctes()} SELECT term_index, term, term_count FROM vocab"

REVIEW_TERM_COUNTS_SQL = f"""
WITH {nouns_ctes()},
occ AS (SELECT rid, review_id, split, unnest(nouns) AS term FROM docs)
SELECT review_id, split, term_index, count(*)::BIGINT AS count
FROM occ JOIN vocab USING (term)
GROUP BY rid, review_id, split, term_index
"""

CORPUS_PROFILE_SQL = f"""
WITH {nouns_ctes()}
SELECT count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE split = 'train')::BIGINT AS train_documents,
       count(*) FILTER (WHERE split = 'test')::BIGINT AS test_documents,
       count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS empty_documents,
       count(*) FILTER (WHERE len(nouns) = 0)::BIGINT AS noun_free_documents,
       coalesce(sum(len(nouns)) FILTER (WHERE split = 'train'), 0)::BIGINT AS train_tokens,
       (SELECT count(*) FROM vocab)::INT AS vocab_size
FROM docs
"""

HELDOUT_VOCABULARY_COVERAGE_SQL = f"""
WITH {nouns_ctes()},
occ AS (SELECT unnest(nouns) AS term FROM docs WHERE split = 'test'),
per AS (SELECT term, count(*) AS n FROM occ GROUP BY term)
SELECT coalesce(sum(n), 0)::BIGINT AS test_tokens,
       coalesce(sum(n) FILTER (WHERE term IN (SELECT term FROM vocab)), 0)::BIGINT AS covered_tokens,
       CASE WHEN coalesce(sum(n), 0) > 0
            THEN coalesce(sum(n) FILTER (WHERE term IN (SELECT term FROM vocab)), 0) / sum(n) END AS coverage,
       count(*)::BIGINT AS test_terms,
       count(*) FILTER (WHERE term NOT IN (SELECT term FROM vocab))::BIGINT AS unseen_terms
FROM per
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
WITH {nouns_ctes()},
occ AS (SELECT rid, unnest(nouns) AS term FROM docs),
real AS (SELECT * FROM occ WHERE term <> 'na')
SELECT term, count(DISTINCT rid)::BIGINT AS doc_freq, count(*)::BIGINT AS term_count,
       ln(((SELECT count(*) FROM docs) + 1) / (count(DISTINCT rid) + 1)) AS idf
FROM real GROUP BY term
"""

CORPUS_SLICE_PROFILE_SQL = f"""
WITH {nouns_ctes()},
g AS (SELECT *, ('0x' || substr(md5('2:' || coalesce(review_id, '')), 1, 8))::BIGINT / 4294967296.0 AS h FROM docs),
fr AS (SELECT unnest([0.2, 0.4, 0.6, 0.8, 1.0])::DOUBLE AS fraction)
SELECT fraction,
       (SELECT count(*) FROM g WHERE h < fraction)::BIGINT AS documents,
       (SELECT count(*) FROM g WHERE h < fraction AND split = 'train')::BIGINT AS train_documents,
       least((SELECT count(DISTINCT term) FROM (SELECT unnest(nouns) AS term FROM g
                                              WHERE h < fraction AND split = 'train')), 262144)::INT AS vocab_size
FROM fr
"""


def _top_terms(key_sql: str, key_name: str, n: int, source: str = "docs", extra: str = "") -> str:
    return f"""
WITH {nouns_ctes()}{extra},
occ AS (SELECT {key_sql} AS {key_name}, unnest(list_filter(nouns, lambda x: x <> 'na')) AS term FROM {source}),
counts AS (SELECT {key_name}, term, count(*) AS term_count FROM occ WHERE {key_name} IS NOT NULL
           GROUP BY {key_name}, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {key_name} ORDER BY term_count DESC, term) AS rank
           FROM counts)
SELECT {key_name}, rank::INT AS rank, term, term_count::BIGINT AS term_count FROM ranked WHERE rank <= {n}
"""


BUSINESS_TOP_TERMS_SQL = _top_terms("business_id", "business_id", 10)

CITY_TOP_TERMS_SQL = _top_terms(
    "city", "city", 20, source="docs_city",
    extra=""",
cities AS (SELECT business_id, nullif(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '') AS city
           FROM businesses),
docs_city AS (SELECT docs.*, cities.city FROM docs JOIN cities USING (business_id))""")

CATEGORY_TOP_TERMS_SQL = _top_terms(
    "category", "category", 20, source="docs_cat",
    extra=""",
cats AS (SELECT DISTINCT business_id, c AS category
         FROM (SELECT business_id,
                      unnest(list_transform(string_split(categories, ','),
                                            lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g')))) AS c
               FROM businesses)
         WHERE c <> ''),
docs_cat AS (SELECT docs.*, cats.category FROM docs JOIN cats USING (business_id))""")

MONTHLY_TERM_TRENDS_SQL = f"""
WITH {nouns_ctes()},
occ AS (SELECT date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month,
               unnest(list_filter(nouns, lambda x: x <> 'na')) AS term
        FROM docs WHERE date IS NOT NULL),
counts AS (SELECT month, term, count(*) AS term_count FROM occ GROUP BY month, term),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY term_count DESC, term) AS rank,
                  term_count / sum(term_count) OVER (PARTITION BY month) AS share
           FROM counts)
SELECT month, rank::INT AS rank, term, term_count::BIGINT AS term_count, share FROM ranked WHERE rank <= 20
"""

STAR_TERM_LIFT_SQL = f"""
WITH {nouns_ctes()},
occ AS (SELECT stars, unnest(list_filter(nouns, lambda x: x <> 'na')) AS term FROM docs WHERE stars IN (1, 5)),
per AS (SELECT term, count(*) FILTER (WHERE stars = 1)::BIGINT AS count_1,
               count(*) FILTER (WHERE stars = 5)::BIGINT AS count_5
        FROM occ GROUP BY term),
tot AS (SELECT sum(count_1) AS n1, sum(count_5) AS n5, count(*) AS v FROM per)
SELECT term, count_1, count_5,
       ln((count_5 + 1) / (n5 + v)) - ln((count_1 + 1) / (n1 + v)) AS log_ratio
FROM per, tot
"""

APPROX_TOP_TERMS_SQL = f"""
WITH {nouns_ctes()},
counts AS (SELECT term, count(*) AS c FROM (SELECT unnest(list_filter(nouns, lambda x: x <> 'na')) AS term FROM docs)
           GROUP BY term)
SELECT rank::INT AS rank, term, c::DOUBLE AS approx_count
FROM (SELECT *, row_number() OVER (ORDER BY c DESC, term) AS rank FROM counts)
WHERE rank <= 100
"""

APPROX_BUSINESS_REVIEW_COUNTS_SQL = """
WITH counts AS (SELECT business_id, count(*) AS c FROM reviews GROUP BY business_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY c DESC, business_id) AS rank FROM counts)
SELECT rank::INT AS rank, business_id, c::DOUBLE AS approx_reviews, c / (SELECT count(*) FROM reviews) AS share
FROM ranked WHERE rank <= 50
"""

REVIEW_INGEST_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars, useful, funny, cool,
       regexp_replace(text, '^\\s+|\\s+$', '', 'g') AS text, date, loaded_at
FROM reviews
WHERE review_id IS NOT NULL AND regexp_replace(review_id, '^\\s+|\\s+$', '', 'g') <> ''
  AND text IS NOT NULL AND regexp_replace(text, '^\\s+|\\s+$', '', 'g') <> ''
"""

REVIEW_UPSERT_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC, user_id DESC NULLS LAST,
        business_id DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST, funny DESC NULLS LAST,
        cool DESC NULLS LAST, text DESC NULLS LAST, date DESC NULLS LAST) AS r
      FROM reviews WHERE review_id IS NOT NULL)
WHERE r = 1
"""

RISING_TERMS_SQL = f"""
WITH latest AS ({REVIEW_UPSERT_SQL}),
{nouns_ctes(source="latest")},
dated AS (SELECT rid, date_trunc('month', date AT TIME ZONE 'UTC')::DATE AS month, nouns FROM docs WHERE date IS NOT NULL),
months AS (SELECT month, count(*) AS reviews FROM dated GROUP BY month),
held AS (SELECT DISTINCT rid, month, unnest(list_filter(nouns, lambda x: x <> 'na')) AS term FROM dated),
terms AS (SELECT month, term, count(*) AS reviews FROM held GROUP BY month, term),
expectations AS (
    SELECT t.month, t.term, t.reviews, m.reviews
           * (1 + coalesce((SELECT sum(p.reviews) FROM terms p WHERE p.term = t.term
                            AND p.month < t.month AND p.month >= t.month - INTERVAL 1 YEAR), 0))
           / (1 + (SELECT sum(p.reviews) FROM months p WHERE p.month < t.month AND p.month >= t.month - INTERVAL 1 YEAR))
           AS expected
    FROM terms t JOIN months m ON m.month = t.month WHERE t.reviews >= 5),
surges AS (SELECT *, (reviews - expected) / sqrt(expected) AS surge FROM expectations WHERE reviews > expected)
SELECT month, rank::INT AS rank, term, reviews, expected, surge
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY surge DESC, term) AS rank FROM surges)
WHERE rank <= 20
"""

RUN_GRID_LOAD_SQL = """
SELECT trim(p->>'runid')::INT AS run_id, trim(p->>'alpha')::DOUBLE AS alpha, trim(p->>'beta')::DOUBLE AS beta,
       trim(p->>'k')::INT AS k, trim(p->>'iterations')::INT AS iterations
FROM (SELECT unnest(json_extract(content, '$.params[*]')) AS p FROM run_grids
      WHERE grid_path = 'em/hyper-params.json')
ORDER BY run_id
"""


def oracle_queries() -> dict[str, str]:
    """Report name -> its reference SQL."""
    return {
        "review_text": REVIEW_TEXT_SQL,
        "review_tokens": REVIEW_TOKENS_SQL,
        "review_tokens_unicode": REVIEW_TOKENS_UNICODE_SQL,
        "review_stop_words_removed": REVIEW_STOP_WORDS_REMOVED_SQL,
        "lexicon_load": LEXICON_LOAD_SQL,
        "review_token_tags": REVIEW_TOKEN_TAGS_SQL,
        "review_nouns": REVIEW_NOUNS_SQL,
        "sql_topic_functions": SQL_TOPIC_FUNCTIONS_SQL,
        "corpus_split": CORPUS_SPLIT_SQL,
        "training_vocabulary": TRAINING_VOCABULARY_SQL,
        "review_term_counts": REVIEW_TERM_COUNTS_SQL,
        "corpus_profile": CORPUS_PROFILE_SQL,
        "heldout_vocabulary_coverage": HELDOUT_VOCABULARY_COVERAGE_SQL,
        "term_document_frequency": TERM_DOCUMENT_FREQUENCY_SQL,
        "corpus_slice_profile": CORPUS_SLICE_PROFILE_SQL,
        "business_top_terms": BUSINESS_TOP_TERMS_SQL,
        "city_top_terms": CITY_TOP_TERMS_SQL,
        "category_top_terms": CATEGORY_TOP_TERMS_SQL,
        "monthly_term_trends": MONTHLY_TERM_TRENDS_SQL,
        "star_term_lift": STAR_TERM_LIFT_SQL,
        "rising_terms": RISING_TERMS_SQL,
        "approx_top_terms": APPROX_TOP_TERMS_SQL,
        "approx_business_review_counts": APPROX_BUSINESS_REVIEW_COUNTS_SQL,
        "review_ingest": REVIEW_INGEST_SQL,
        "review_upsert": REVIEW_UPSERT_SQL,
        "run_grid_load": RUN_GRID_LOAD_SQL,
    }
