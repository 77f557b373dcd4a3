"""SQL definitions (DuckDB dialect) of what the jobs compute.

Each constant is one self-contained query over the tables registered as views
under their own names (``web_docs``, ``doc_vectors``, ...).  The tests run
them in DuckDB and compare their rows with the Spark jobs, so every exact
result has an independent statement of its meaning.  Hash buckets are
computed here with MurmurHash3 x86-32 (seed 42) written out in SQL, which is
the function ``HashingTF`` applies to a term's UTF-8 bytes.
"""

from __future__ import annotations

from wordmill.functions.stopwords import ENGLISH_STOP_WORDS

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_WS = r"[\t\n\x0B\f\r ]"
_REGEX = _WS + r"""+|[.,;!?()"'']"""

CORPUS = "corpus AS (SELECT doc_id, any_value(text) AS text FROM web_docs WHERE text IS NOT NULL GROUP BY doc_id)"
DOCS = "docs AS (SELECT doc_id, any_value(COLUMNS(* EXCLUDE (doc_id))) FROM web_docs GROUP BY doc_id)"


def regex_tokens(text: str = "text") -> str:
    return f"list_filter(regexp_split_to_array(lower({text}), '{_REGEX}'), lambda x: x <> '')"


def whitespace_tokens(text: str = "text") -> str:
    parts = f"string_split_regex(lower({text}), '{_WS}')"
    last = f"list_max(list_transform({parts}, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END))"
    return f"CASE WHEN {text} = '' THEN [''] ELSE list_slice({parts}, 1, {last}) END"


def without_stop_words(tokens: str) -> str:
    return f"list_filter({tokens}, lambda x: NOT list_contains({_STOP}, x))"


FILTERED = f"filtered AS (SELECT doc_id, {without_stop_words(regex_tokens())} AS f FROM corpus)"
WS_FILTERED = f"ws_filtered AS (SELECT doc_id, {without_stop_words(whitespace_tokens())} AS f FROM corpus)"
TERMS = "terms AS (SELECT doc_id, unnest(range(len(f))) AS pos, unnest(f) AS word FROM filtered)"

_M32 = "4294967296"


def _mix(k: str) -> str:
    a = f"(({k}) * 3432918353::UBIGINT) % {_M32}::UBIGINT"
    r = f"((({a}) << 15) | (({a}) >> 17)) % {_M32}::UBIGINT"
    return f"((({r}) * 461845907::UBIGINT) % {_M32}::UBIGINT)"


def _step(h: str, k: str) -> str:
    x = f"xor({h}, {_mix(k)})"
    r = f"((({x}) << 13) | (({x}) >> 19)) % {_M32}::UBIGINT"
    return f"((({r}) * 5 + 3864292196::UBIGINT) % {_M32}::UBIGINT)"


def bucket_cte(name: str, words: str, n: int | str) -> str:
    """CTE ``name(word, bucket, h)``: HashingTF's bucket of every word in ``words`` (and the signed hash)."""
    blk = ("('0x' || substr(hx, 8*k+7, 2) || substr(hx, 8*k+5, 2) || substr(hx, 8*k+3, 2) "
           "|| substr(hx, 8*k+1, 2))::UBIGINT")
    q = "(n // 4) * 8"
    tail = (f"CASE n % 4 WHEN 0 THEN 0::UBIGINT "
            f"WHEN 1 THEN ('0x' || substr(hx, {q}+1, 2))::UBIGINT "
            f"WHEN 2 THEN ('0x' || substr(hx, {q}+3, 2) || substr(hx, {q}+1, 2))::UBIGINT "
            f"ELSE ('0x' || substr(hx, {q}+5, 2) || substr(hx, {q}+3, 2) || substr(hx, {q}+1, 2))::UBIGINT END")
    body = f"list_reduce([42::UBIGINT] || list_transform(range(n // 4), lambda k: {blk}), lambda h, k: {_step('h', 'k')})"
    return f"""
{name}_b AS (SELECT word, hex(encode(word)) AS hx, octet_length(encode(word)) AS n FROM {words}),
{name}_h1 AS (SELECT word, xor(xor({body}, {_mix(tail)}), n::UBIGINT) AS h FROM {name}_b),
{name}_h2 AS (SELECT word, (xor(h, h >> 16) * 2246822507::UBIGINT) % {_M32}::UBIGINT AS h FROM {name}_h1),
{name}_h3 AS (SELECT word, (xor(h, h >> 13) * 3266489909::UBIGINT) % {_M32}::UBIGINT AS h FROM {name}_h2),
{name}_h4 AS (SELECT word, xor(h, h >> 16) AS h FROM {name}_h3),
{name}_s AS (SELECT word, CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END AS h
           FROM {name}_h4),
{name} AS (SELECT word, ((h % {n}) + {n}) % {n} AS bucket, h FROM {name}_s)"""


def _tfidf(filtered: str, n: int) -> str:
    return f"""WITH {CORPUS}, {FILTERED}, {WS_FILTERED},
t AS (SELECT doc_id, unnest(f) AS word FROM {filtered}),
w AS (SELECT DISTINCT word FROM t), {bucket_cte('bk', 'w', n)},
tf AS (SELECT doc_id, bucket::INT AS bucket, count(*)::DOUBLE AS tf FROM t JOIN bk USING (word) GROUP BY ALL),
d AS (SELECT count(*) AS n_docs FROM corpus),
df AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket)
SELECT doc_id, bucket, tf, tf * ln((n_docs + 1.0) / (df + 1.0)) AS weight FROM tf JOIN df USING (bucket), d"""


TFIDF_REGEX = _tfidf("filtered", 20000)
TFIDF_COMPACT = _tfidf("filtered", 1000)
TFIDF_WHITESPACE = _tfidf("ws_filtered", 20000)

HASHING_TF = f"""WITH {CORPUS}, {FILTERED},
t AS (SELECT doc_id, unnest(f) AS word FROM filtered),
w AS (SELECT DISTINCT word FROM t), {bucket_cte('bk', 'w', 20000)}
SELECT doc_id, bucket::INT AS bucket, count(*)::DOUBLE AS tf FROM t JOIN bk USING (word) GROUP BY ALL"""

IDF_TABLE = f"""WITH {CORPUS}, {FILTERED},
t AS (SELECT DISTINCT doc_id, word FROM (SELECT doc_id, unnest(f) AS word FROM filtered)),
w AS (SELECT DISTINCT word FROM t), {bucket_cte('bk', 'w', 20000)},
d AS (SELECT count(*) AS n_docs FROM corpus)
SELECT bucket::INT AS bucket, count(DISTINCT doc_id) AS doc_freq,
       ln((any_value(n_docs) + 1.0) / (count(DISTINCT doc_id) + 1.0)) AS idf
FROM t JOIN bk USING (word), d GROUP BY bucket"""

TOP_TFIDF_TERMS = f"""WITH r AS ({TFIDF_REGEX})
SELECT doc_id, rank::INT AS rank, bucket, weight FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, bucket) AS rank FROM r)
WHERE rank <= 5"""

PREVIEW_RESULTS = f"""WITH r AS ({TFIDF_REGEX}), {CORPUS},
first AS (SELECT doc_id, text FROM corpus ORDER BY doc_id LIMIT 20)
SELECT doc_id, text,
       coalesce(list(bucket ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []::INT[]) AS buckets,
       coalesce(list(weight ORDER BY bucket) FILTER (WHERE bucket IS NOT NULL), []::DOUBLE[]) AS weights
FROM first LEFT JOIN r USING (doc_id) GROUP BY doc_id, text"""

BUCKET_COLLISIONS = f"""WITH {CORPUS}, {FILTERED},
w AS (SELECT DISTINCT unnest(f) AS word FROM filtered), {bucket_cte('bk', 'w', 20000)}
SELECT bucket::INT AS bucket, count(*) AS n_terms, list(word ORDER BY word COLLATE C) AS terms
FROM bk GROUP BY bucket HAVING count(*) >= 2"""

HASH_COLLISION_CHECK = f"""WITH {CORPUS}, {FILTERED}, {WS_FILTERED},
rv AS (SELECT DISTINCT word FROM (SELECT unnest(f) AS word FROM filtered) WHERE length(word) >= 2),
wv AS (SELECT DISTINCT word FROM (SELECT unnest(f) AS word FROM ws_filtered) WHERE length(word) >= 2),
{bucket_cte('r20', 'rv', 20000)}, {bucket_cte('r1', 'rv', 1000)}, {bucket_cte('w20', 'wv', 20000)}
SELECT 'regex' AS tokenizer, 20000 AS num_features, count(*) AS vocab_size, 20000 < count(*) AS collisions_expected,
       count(DISTINCT bucket) AS used_buckets FROM r20
UNION ALL SELECT 'regex', 1000, count(*), 1000 < count(*), count(DISTINCT bucket) FROM r1
UNION ALL SELECT 'whitespace', 20000, count(*), 20000 < count(*), count(DISTINCT bucket) FROM w20"""

COUNT_DOCUMENTS = "SELECT count(DISTINCT doc_id) AS n_docs FROM web_docs WHERE text IS NOT NULL"

TEXT_SNIPPET = f"WITH {CORPUS} SELECT doc_id, substr(text, 1, 100) || '...' AS snippet FROM corpus"

RANDOM_LABEL = (f"WITH {CORPUS} SELECT doc_id, (('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::UBIGINT % 2)::INT"
                " AS label FROM corpus")

LIMIT_CORPUS = f"WITH {CORPUS} SELECT doc_id, text FROM corpus ORDER BY doc_id LIMIT 1000"

INDEX_ROWS = f"WITH {CORPUS} SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS row_index FROM corpus"

DUPLICATE_TEXTS = f"""WITH {CORPUS}
SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS group_id, count(*) OVER (PARTITION BY text) AS group_size
FROM corpus QUALIFY group_size >= 2"""

_LANG = "coalesce(split_part(lower(trim(lang)), '-', 1), 'unknown')"
_HOST = "lower(trim(host))"

DAILY_CRAWL_VOLUME = f"""WITH {DOCS}
SELECT (crawled_at AT TIME ZONE 'UTC')::DATE AS day, {_LANG} AS lang, count(*) AS n_docs,
       count(*) FILTER (WHERE ingested_at - crawled_at > INTERVAL 48 HOUR) AS n_late,
       count(*) FILTER (WHERE text IS NULL) AS n_null_text
FROM docs GROUP BY ALL"""

HOST_CORPUS_SUMMARY = f"""WITH {DOCS}
SELECT {_HOST} AS host, count(*) AS n_docs, count(*) FILTER (WHERE text IS NULL) AS n_null_text,
       coalesce(sum(len({regex_tokens()})), 0)::BIGINT AS n_tokens,
       CASE WHEN count(text) > 0 THEN coalesce(sum(len({regex_tokens()})), 0) / count(text) END AS avg_tokens
FROM docs GROUP BY ALL"""

TOKENIZE_REGEX = f"WITH {CORPUS} SELECT doc_id, {regex_tokens()} AS tokens FROM corpus"
TOKENIZE_WHITESPACE = f"WITH {CORPUS} SELECT doc_id, {whitespace_tokens()} AS tokens FROM corpus"
REMOVE_STOPWORDS = f"WITH {CORPUS}, {FILTERED} SELECT doc_id, f AS filtered_tokens FROM filtered"
EXPLODE_TERMS = f"WITH {CORPUS}, {FILTERED}, {TERMS} SELECT doc_id, pos::INT AS pos, word FROM terms"

DOCUMENT_TOKEN_COUNTS = f"""WITH {CORPUS}
SELECT doc_id, len({regex_tokens()})::INT AS n_tokens, len({without_stop_words(regex_tokens())})::INT AS n_filtered,
       len(list_distinct({without_stop_words(regex_tokens())}))::INT AS n_distinct FROM corpus"""

CUSTOM_STOPWORD_FILTER = f"""WITH c AS (SELECT doc_id, {_LANG} AS lang, text FROM (
            SELECT doc_id, any_value(lang) AS lang, any_value(text) AS text FROM web_docs
            WHERE text IS NOT NULL GROUP BY doc_id)),
lists AS (SELECT {_LANG} AS lang, list(DISTINCT lower(trim(word))) AS stop FROM stop_lists
          WHERE list_name = 'default' GROUP BY ALL)
SELECT doc_id, lang,
       CASE WHEN stop IS NULL THEN {regex_tokens()}
            ELSE list_filter({regex_tokens()}, lambda x: NOT list_contains(stop, x)) END AS filtered_tokens
FROM c LEFT JOIN lists USING (lang)"""

VOCABULARY_SIZE = f"""WITH {CORPUS}, {FILTERED}, {WS_FILTERED}
SELECT 'regex' AS tokenizer, count(*) AS n_tokens, count(DISTINCT word) FILTER (WHERE length(word) >= 2) AS vocab_size
FROM (SELECT unnest(f) AS word FROM filtered)
UNION ALL
SELECT 'whitespace', count(*), count(DISTINCT word) FILTER (WHERE length(word) >= 2)
FROM (SELECT unnest(f) AS word FROM ws_filtered)"""

TERM_DOCUMENT_FREQUENCY = f"""WITH {CORPUS}, {FILTERED}, {TERMS}
SELECT word, count(DISTINCT doc_id) AS doc_freq, count(*) AS occurrences FROM terms GROUP BY word"""

TOP_TERMS_OVERALL = f"""WITH {CORPUS}, {FILTERED}, {TERMS}
SELECT row_number() OVER (ORDER BY count(*) DESC, word COLLATE C)::INT AS rank, word, count(*) AS occurrences,
       count(DISTINCT doc_id) AS doc_freq
FROM terms WHERE length(word) >= 2 GROUP BY word ORDER BY rank LIMIT 100"""

TOP_TERMS_BY_HOST = f"""WITH c AS (SELECT doc_id, any_value(host) AS host, any_value(text) AS text FROM web_docs
                                 WHERE text IS NOT NULL GROUP BY doc_id),
t AS (SELECT {_HOST} AS host, unnest({without_stop_words(regex_tokens())}) AS word FROM c WHERE host IS NOT NULL),
g AS (SELECT host, word, count(*) AS occurrences FROM t WHERE length(word) >= 2 GROUP BY ALL)
SELECT host, rank::INT AS rank, word, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY host ORDER BY occurrences DESC, word COLLATE C) AS rank FROM g)
WHERE rank <= 10"""

VOCABULARY_BY_LANGUAGE = f"""WITH c AS (SELECT doc_id, any_value(lang) AS lang, any_value(text) AS text FROM web_docs
                                      WHERE text IS NOT NULL GROUP BY doc_id),
f AS (SELECT doc_id, {_LANG} AS lang, {without_stop_words(regex_tokens())} AS f FROM c),
v AS (SELECT lang, count(DISTINCT word) AS vocab_size FROM (SELECT lang, unnest(f) AS word FROM f)
      WHERE length(word) >= 2 GROUP BY lang)
SELECT lang, count(*) AS n_docs, sum(len(f))::BIGINT AS n_tokens, coalesce(any_value(vocab_size), 0) AS vocab_size
FROM f LEFT JOIN v USING (lang) GROUP BY lang"""

STOPWORD_RATIO_BY_LANGUAGE = f"""WITH c AS (SELECT doc_id, any_value(lang) AS lang, any_value(text) AS text FROM web_docs
                                          WHERE text IS NOT NULL GROUP BY doc_id),
f AS (SELECT {_LANG} AS lang, len({regex_tokens()}) AS n, len({without_stop_words(regex_tokens())}) AS nf FROM c)
SELECT lang, sum(n)::BIGINT AS n_tokens, sum(n - nf)::BIGINT AS n_stop,
       CASE WHEN sum(n) > 0 THEN sum(n - nf) / sum(n) END AS stop_ratio FROM f GROUP BY lang"""

RESOLVE_ANNOTATIONS = """SELECT doc_id, arg_max(label, (annotated_at, annotation_id))::INT AS label, count(*) AS n_labels,
       min(label) = max(label) AS agreement
FROM annotations WHERE label IS NOT NULL GROUP BY doc_id"""

# --- stored vectors ---------------------------------------------------------------------------

LATEST_VECTORS = """latest AS (
  SELECT model, doc_id, any_value(vector) AS vector FROM (
    SELECT * FROM doc_vectors QUALIFY made_at = max(made_at) OVER (PARTITION BY model, doc_id))
  GROUP BY model, doc_id
  HAVING count(DISTINCT vector) = 1 AND count(vector) = count(*) AND len(any_value(vector)) = 100)"""

_COS = ("CASE WHEN list_dot_product(a::DOUBLE[], a::DOUBLE[]) = 0 OR list_dot_product(b::DOUBLE[], b::DOUBLE[]) = 0 "
        "THEN 0.0 ELSE list_dot_product(a::DOUBLE[], b::DOUBLE[]) / (sqrt(list_dot_product(a::DOUBLE[], a::DOUBLE[])) "
        "* sqrt(list_dot_product(b::DOUBLE[], b::DOUBLE[]))) END")


def _cos(a: str, b: str) -> str:
    return _COS.replace("a::", f"{a}::").replace("b::", f"{b}::")


NORMALIZE_VECTORS = f"""WITH {LATEST_VECTORS}
SELECT doc_id, CASE WHEN list_dot_product(vector::DOUBLE[], vector::DOUBLE[]) = 0 THEN list_transform(vector::DOUBLE[], lambda x: 0.0)
       ELSE list_transform(vector::DOUBLE[], lambda x: x / sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[]))) END
       AS norm_vector FROM latest WHERE model = 'w2v-100-a'"""

COSINE_TO_QUERY = f"""WITH {LATEST_VECTORS}, m AS (SELECT * FROM latest WHERE model = 'w2v-100-a'),
q AS (SELECT doc_id AS query_id, vector AS qv FROM m ORDER BY doc_id LIMIT 1)
SELECT doc_id, {_cos('vector', 'qv')} AS similarity FROM m, q WHERE doc_id <> query_id"""

NEAREST_DOCUMENTS = f"""WITH {LATEST_VECTORS}, m AS (SELECT * FROM latest WHERE model = 'w2v-100-a'),
q AS (SELECT doc_id AS query_id, vector AS qv FROM m ORDER BY doc_id LIMIT 1),
s AS (SELECT query_id, doc_id, {_cos('vector', 'qv')} AS similarity FROM m, q WHERE doc_id <> query_id)
SELECT query_id, row_number() OVER (ORDER BY round(similarity, 6) DESC, doc_id)::INT AS rank, doc_id, similarity
FROM s QUALIFY rank <= 5"""

BATCH_NEAREST_DOCUMENTS = f"""WITH {LATEST_VECTORS},
r AS (SELECT request_id, doc_id AS query_id, model, coalesce(k, 5) AS k FROM search_requests WHERE coalesce(k, 5) > 0),
q AS (SELECT DISTINCT r.model, r.query_id, l.vector AS qv FROM r JOIN latest l ON l.model = r.model AND l.doc_id = r.query_id),
s AS (SELECT q.model, q.query_id, c.doc_id, {_cos('c.vector', 'qv')} AS similarity
      FROM q JOIN latest c ON c.model = q.model AND c.doc_id <> q.query_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, query_id ORDER BY round(similarity, 6) DESC, doc_id) AS rank FROM s)
SELECT request_id, rank::INT AS rank, doc_id, similarity FROM r JOIN ranked USING (model, query_id) WHERE rank <= k"""

RELATED_CONTENT_SUGGESTIONS = f"""WITH hits AS ({BATCH_NEAREST_DOCUMENTS}),
d AS (SELECT doc_id, any_value(host) AS host, any_value(text) AS text FROM web_docs GROUP BY doc_id)
SELECT request_id, rank, doc_id, similarity, host, substr(text, 1, 100) || '...' AS snippet
FROM hits LEFT JOIN d USING (doc_id)"""

TFIDF_BATCH_NEAREST_DOCUMENTS = f"""WITH {CORPUS}, w AS ({TFIDF_REGEX}),
n AS (SELECT doc_id, sqrt(sum(weight * weight)) AS length FROM w GROUP BY doc_id),
r AS (SELECT request_id, doc_id AS query_id, coalesce(k, 5) AS k FROM search_requests WHERE coalesce(k, 5) > 0),
q AS (SELECT DISTINCT query_id FROM r JOIN corpus ON doc_id = query_id),
dots AS (SELECT a.doc_id AS query_id, b.doc_id, sum(a.weight * b.weight) AS dot
         FROM q JOIN w a ON a.doc_id = q.query_id JOIN w b ON a.bucket = b.bucket GROUP BY ALL),
s AS (SELECT q.query_id, c.doc_id,
             CASE WHEN coalesce(a.length, 0) = 0 OR coalesce(b.length, 0) = 0 THEN 0.0
                  ELSE coalesce(dot, 0.0) / (a.length * b.length) END AS similarity
      FROM q JOIN corpus c ON c.doc_id <> q.query_id LEFT JOIN dots USING (query_id, doc_id)
      LEFT JOIN n a ON a.doc_id = q.query_id LEFT JOIN n b ON b.doc_id = c.doc_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 6) DESC, doc_id) AS rank FROM s)
SELECT request_id, rank::INT AS rank, doc_id, similarity FROM r JOIN ranked USING (query_id) WHERE rank <= k"""

SIMILARITY_PAIRS_ABOVE_THRESHOLD = f"""WITH {LATEST_VECTORS}, m AS (SELECT doc_id, vector FROM latest WHERE model = 'w2v-100-a')
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, {_cos('a.vector', 'b.vector')} AS similarity
FROM m a JOIN m b ON a.doc_id < b.doc_id WHERE {_cos('a.vector', 'b.vector')} >= 0.95"""

NEAR_DUPLICATE_CLUSTERS = f"""WITH RECURSIVE pairs AS ({SIMILARITY_PAIRS_ABOVE_THRESHOLD}),
e AS (SELECT doc_a AS u, doc_b AS v FROM pairs UNION SELECT doc_b, doc_a FROM pairs),
reach(u, v) AS (SELECT u, u FROM e UNION SELECT reach.u, e.v FROM reach JOIN e ON reach.v = e.u),
comp AS (SELECT u AS doc_id, min(v) AS cluster_id FROM reach GROUP BY u)
SELECT doc_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""

VALIDATE_DOC_VECTORS = """WITH g AS (SELECT doc_id, model, vector, made_at, count(*) AS copies FROM doc_vectors GROUP BY ALL),
i AS (SELECT *, CASE WHEN vector IS NULL THEN 'null_vector' WHEN len(vector) <> 100 THEN 'wrong_width'
                     WHEN list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x))) THEN 'non_finite'
                     WHEN list_bool_and(list_transform(vector, lambda x: x = 0)) THEN 'zero_norm' END AS issue FROM g)
SELECT doc_id, model, made_at, issue FROM i, range(copies) WHERE issue IS NOT NULL
UNION ALL SELECT doc_id, model, made_at, 'repeated_row' FROM i, range(copies - 1)"""

UPSERT_DOC_VECTORS = """WITH v AS (SELECT * FROM doc_vectors WHERE vector IS NOT NULL AND len(vector) = 100
                             AND NOT list_bool_or(list_transform(vector, lambda x: isnan(x) OR isinf(x))))
SELECT doc_id, model, arg_min(vector, (-epoch_us(made_at), vector)) AS vector, max(made_at) AS made_at
FROM v GROUP BY doc_id, model"""

# --- flows and settings ---------------------------------------------------------------------

COMPARE_RUNS = f"""WITH {CORPUS},
v AS (SELECT c.config_id, count(DISTINCT t.word) FILTER (WHERE length(t.word) >= 2) AS vocab_size
      FROM run_configs c, LATERAL (
        SELECT unnest(list_filter(
          CASE WHEN c.tokenizer = 'regex'
               THEN list_filter(regexp_split_to_array(lower(text), c.split_pattern), lambda x: x <> '')
               ELSE {whitespace_tokens()} END, lambda x: NOT list_contains({_STOP}, x))) AS word FROM corpus) t
      GROUP BY c.config_id)
SELECT c.config_id, c.name, c.tokenizer, c.vectorizer, c.classifier, c.num_features,
       (SELECT count(*) FROM corpus) AS n_docs, coalesce(v.vocab_size, 0) AS vocab_size,
       CASE WHEN c.num_features IS NULL THEN NULL ELSE c.num_features < coalesce(v.vocab_size, 0) END
         AS collisions_expected
FROM run_configs c LEFT JOIN v USING (config_id)"""

EXPORT_RESULTS = f"WITH {DOCS} SELECT doc_id, url, lang, text, crawled_at FROM docs WHERE text IS NOT NULL"

UPSERT_CORPUS = f"WITH {DOCS} SELECT doc_id, url, host, lang, text, crawled_at, ingested_at FROM docs"

# --- whole runs and streams -------------------------------------------------------------------

RUN_TEXT_ANALYSIS = f"""WITH {CORPUS}, {FILTERED}, {WS_FILTERED},
r AS (SELECT count(DISTINCT word) FILTER (WHERE length(word) >= 2) AS v FROM (SELECT unnest(f) AS word FROM filtered)),
w AS (SELECT count(DISTINCT word) FILTER (WHERE length(word) >= 2) AS v FROM (SELECT unnest(f) AS word FROM ws_filtered)),
n AS (SELECT count(*) AS n_docs FROM corpus),
flows(flow, ws, num_features) AS (VALUES ('basic', false, 20000), ('whitespace', true, 20000),
      ('compact', false, 1000), ('classifier', false, 20000), ('embedding', false, NULL))
SELECT flow, n_docs, CASE WHEN ws THEN w.v ELSE r.v END AS vocab_size, num_features::INT AS num_features,
       CASE WHEN num_features IS NULL THEN NULL ELSE num_features < (CASE WHEN ws THEN w.v ELSE r.v END) END
         AS collisions_expected
FROM flows, n, r, w"""

_ON_TIME = f"""{DOCS},
ontime AS (SELECT * FROM docs WHERE text IS NOT NULL AND NOT (ingested_at - crawled_at > INTERVAL 48 HOUR))"""

STREAM_TERM_COUNTS_HOURLY = f"""WITH {_ON_TIME},
t AS (SELECT date_trunc('hour', crawled_at AT TIME ZONE 'UTC') AS window_start,
             unnest({without_stop_words(regex_tokens())}) AS word FROM ontime)
SELECT window_start, word, count(*) AS occurrences FROM t WHERE length(word) >= 2 GROUP BY ALL"""

STREAM_HOST_ACTIVITY = f"""WITH {_ON_TIME}
SELECT {_HOST} AS host, date_trunc('hour', crawled_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_docs,
       sum(len({regex_tokens()}))::BIGINT AS n_tokens
FROM ontime WHERE host IS NOT NULL GROUP BY ALL"""

STREAM_NEW_TERMS_DAILY = f"""WITH {_ON_TIME},
t AS (SELECT DISTINCT (crawled_at AT TIME ZONE 'UTC')::DATE AS day, word FROM (
        SELECT crawled_at, unnest({without_stop_words(regex_tokens())}) AS word FROM ontime) WHERE length(word) >= 2),
f AS (SELECT word, min(day) AS first_day FROM t GROUP BY word)
SELECT day, count(*) AS n_terms, count(*) FILTER (WHERE day = first_day) AS n_new_terms FROM t JOIN f USING (word)
GROUP BY day"""

_TS = "json_extract_string(line, '$.timestamp')"
INGEST_JSON_CORPUS = f"""WITH v AS (
  SELECT *, json_type(line, '$.id') AS id_t, json_type(line, '$.text') AS text_t FROM raw_feed
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND trim(line, ' \t\n\r') LIKE '{{%}}'),
ok AS (SELECT * FROM v WHERE id_t IN ('BIGINT', 'UBIGINT') AND text_t = 'VARCHAR'),
d AS (SELECT json_extract(line, '$.id')::BIGINT AS doc_id, arg_min(line_id, line_id) AS line_id FROM ok GROUP BY 1)
SELECT d.doc_id,
       CASE WHEN json_type(line, '$.url') = 'VARCHAR' THEN json_extract_string(line, '$.url') END AS url,
       CASE WHEN json_type(line, '$.lang') = 'VARCHAR' THEN json_extract_string(line, '$.lang') END AS lang,
       json_extract_string(line, '$.text') AS text,
       CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' AND (
              regexp_full_match({_TS}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
              OR regexp_full_match({_TS}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}'))
            THEN try_strptime(replace(replace({_TS}, 'T', ' '), 'Z', '') || '+00', '%Y-%m-%d %H:%M:%S%z') END
         AS crawled_at,
       d.line_id, shard, line_no
FROM d JOIN ok USING (line_id)"""

RUN_CONFIGURED_TFIDF = f"""WITH {CORPUS},
cfg AS (SELECT * FROM run_configs WHERE vectorizer = 'hashing_tfidf'),
t AS (SELECT c.config_id, c.num_features, d.doc_id, unnest(list_filter(
        CASE WHEN c.tokenizer = 'regex'
             THEN list_filter(regexp_split_to_array(lower(d.text), c.split_pattern), lambda x: x <> '')
             ELSE {whitespace_tokens('d.text')} END, lambda x: NOT list_contains({_STOP}, x))) AS word
      FROM cfg c, corpus d),
w AS (SELECT DISTINCT word FROM t), {bucket_cte('bk', 'w', 1)},
tf AS (SELECT config_id, doc_id, (((h % num_features) + num_features) % num_features)::INT AS bucket,
              count(*)::DOUBLE AS tf FROM t JOIN bk USING (word) GROUP BY ALL),
n AS (SELECT count(*) AS n_docs FROM corpus),
df AS (SELECT config_id, bucket, count(*) AS df FROM tf GROUP BY ALL)
SELECT config_id, doc_id, bucket, tf, tf * ln((n_docs + 1.0) / (df + 1.0)) AS weight
FROM tf JOIN df USING (config_id, bucket), n"""
