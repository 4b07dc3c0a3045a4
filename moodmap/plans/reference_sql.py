"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the stored tables registered as views
under their own names. The tests run these in DuckDB and compare them with
the Spark jobs; they are a second statement of the rules, not an execution
path. Shared steps are common table expressions composed below.
"""

from __future__ import annotations

WS = r"\t-\r\x1c-\x20\x85\p{Z}"

CORPUS = """corpus AS (
  SELECT DISTINCT ON (id) * FROM archived_posts WHERE lang = 'en' AND text IS NOT NULL
)"""

CLEAN = f"""cleaned AS (
  SELECT id, text, user_name, array_to_string(list_filter(
      regexp_split_to_array(regexp_replace(text, 'http[^{WS}]+', '', 'g'), '[{WS}!"#'',.:-@]+'),
      lambda x: regexp_full_match(x, '\\p{{L}}+')), ' ') AS clean
  FROM corpus
)"""

TOKENS = """tokenized AS (
  SELECT id, text, user_name, clean,
         list_filter(regexp_extract_all(lower(clean), '[\\p{L}\\p{N}_]+'), lambda x: length(x) >= 3) AS tokens
  FROM cleaned
), stops AS (
  SELECT list(term) AS stop FROM lexicon WHERE kind = 'stop'
), topic AS (
  SELECT t.id, t.tokens, list_filter(t.tokens, lambda x: NOT list_contains(s.stop, x)) AS topic_tokens
  FROM tokenized t, stops s
)"""

VOCAB = """vocab AS (
  SELECT (row_number() OVER (ORDER BY cf DESC, term) - 1)::INTEGER AS term_id, term, cf, df FROM (
    SELECT term, SUM(c)::BIGINT AS cf, COUNT(*)::BIGINT AS df FROM (
      SELECT id, term, COUNT(*) AS c FROM (SELECT id, unnest(topic_tokens) AS term FROM topic) GROUP BY id, term
    ) GROUP BY term
  ) WHERE cf >= 2
)"""

LABELLED = """labelled AS (
  SELECT l.keyword, l.sentiment, c.id, c.text
  FROM (SELECT DISTINCT post_id, keyword, sentiment FROM sentiment_labels) l
  JOIN corpus c ON l.post_id = c.id
)"""

FEATURES = """features AS (
  SELECT DISTINCT t.id, v.term_id FROM (SELECT id, unnest(tokens) AS term FROM tokenized) t
  JOIN vocab v ON v.term = t.term
)"""

NB_MODEL = """train AS (
  SELECT row_number() OVER () AS r, l.sentiment, l.id FROM labelled l
), n_c AS (
  SELECT sentiment, COUNT(*) AS n FROM train GROUP BY sentiment
), d AS (
  SELECT t.sentiment, f.term_id, COUNT(*) AS d FROM train t JOIN features f ON f.id = t.id
  GROUP BY t.sentiment, f.term_id
), tot AS (
  SELECT sentiment, SUM(d) AS s FROM d GROUP BY sentiment
), model AS (
  SELECT n.sentiment, v.term_id,
         ln(n.n / (SELECT SUM(n) FROM n_c)) AS log_prior,
         ln((COALESCE(d.d, 0) + 1.0) / (COALESCE(tot.s, 0) + (SELECT COUNT(*) FROM vocab))) AS log_theta
  FROM n_c n CROSS JOIN vocab v
  LEFT JOIN d ON d.sentiment = n.sentiment AND d.term_id = v.term_id
  LEFT JOIN tot ON tot.sentiment = n.sentiment
)"""

PREDICT = """scores AS (
  SELECT c.id, p.sentiment, p.log_prior + COALESCE(SUM(m.log_theta), 0) AS score
  FROM corpus c CROSS JOIN (SELECT DISTINCT sentiment, log_prior FROM model) p
  LEFT JOIN features f ON f.id = c.id
  LEFT JOIN model m ON m.sentiment = p.sentiment AND m.term_id = f.term_id
  GROUP BY c.id, p.sentiment, p.log_prior
), predicted AS (
  SELECT id, sentiment FROM (
    SELECT id, sentiment, row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, sentiment) AS rk
    FROM scores) WHERE rk = 1
)"""

FIXED_TOPICS = """tmodel AS (
  SELECT t.topic_id, v.term_id, v.term,
         (CASE WHEN v.term_id % 10 = t.topic_id THEN 200.0 * v.cf ELSE v.cf * 1.0 END) AS raw
  FROM vocab v CROSS JOIN (SELECT range::INTEGER AS topic_id FROM range(10)) t WHERE v.term_id < 1000
), phi AS (
  SELECT topic_id, term_id, term, raw / SUM(raw) OVER (PARTITION BY topic_id) AS weight FROM tmodel
), q AS (
  SELECT topic_id, term, weight / SUM(weight) OVER (PARTITION BY term) AS q FROM phi
), post_terms AS (
  SELECT id, unnest(topic_tokens) AS term FROM topic
), known AS (
  SELECT p.id, COUNT(*) AS n FROM post_terms p WHERE p.term IN (SELECT term FROM phi) GROUP BY p.id
), sums AS (
  SELECT p.id, q.topic_id, SUM(q.q) AS s FROM post_terms p JOIN q ON q.term = p.term GROUP BY p.id, q.topic_id
), doc_topics AS (
  SELECT id, topic_id, weight FROM (
    SELECT c.id, t.topic_id,
           CASE WHEN k.n IS NULL THEN 0.1 ELSE COALESCE(s.s, 0) / k.n END AS weight
    FROM corpus c CROSS JOIN (SELECT range::INTEGER AS topic_id FROM range(10)) t
    LEFT JOIN known k ON k.id = c.id
    LEFT JOIN sums s ON s.id = c.id AND s.topic_id = t.topic_id
  ) WHERE weight >= 0.01
), top AS (
  SELECT topic_id, rank::INTEGER AS rank, term, weight FROM (
    SELECT topic_id, term, weight, row_number() OVER (PARTITION BY topic_id ORDER BY weight DESC, term) AS rank
    FROM phi) WHERE rank <= 5
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CLEAN_TEXT = _with(CORPUS, CLEAN) + "SELECT id, clean FROM cleaned"
TOKENIZE_POSTS = _with(CORPUS, CLEAN, TOKENS) + "SELECT id, tokens FROM tokenized"
REMOVE_STOPWORDS = _with(CORPUS, CLEAN, TOKENS) + "SELECT id, topic_tokens AS tokens FROM topic"
BUILD_VOCABULARY = _with(CORPUS, CLEAN, TOKENS, VOCAB) + "SELECT term_id, term, cf, df FROM vocab"
TOKEN_COUNTS = _with(CORPUS, CLEAN, TOKENS) + \
    "SELECT term, COUNT(*)::BIGINT AS n FROM (SELECT unnest(topic_tokens) AS term FROM topic) GROUP BY term"
TERM_COUNTS = _with(CORPUS, CLEAN, TOKENS, VOCAB) + """SELECT p.id, v.term_id, COUNT(*)::BIGINT AS count
FROM (SELECT id, unnest(topic_tokens) AS term FROM topic) p JOIN vocab v ON v.term = p.term
GROUP BY p.id, v.term_id"""
PRESENCE_FEATURES = _with(CORPUS, CLEAN, TOKENS, VOCAB, FEATURES) + """SELECT c.id,
  COALESCE(list_sort(list(f.term_id) FILTER (WHERE f.term_id IS NOT NULL)), []::INTEGER[]) AS term_ids
FROM corpus c LEFT JOIN features f ON f.id = c.id GROUP BY c.id"""
RAW_WORD_COUNTS = """SELECT word, COUNT(*)::BIGINT AS n FROM (
  SELECT regexp_replace(unnest(string_split(text, ' ')), '[^\\p{L}\\p{N}]', '', 'g') AS word
  FROM (SELECT DISTINCT ON (id) text FROM archived_posts WHERE text IS NOT NULL)
) WHERE word <> '' GROUP BY word"""
HYDRATE_LABELLED_CORPUS = _with(CORPUS, LABELLED) + "SELECT keyword, sentiment, id, text FROM labelled"
LABEL_DISTRIBUTION = _with(CORPUS, LABELLED) + """SELECT g.sentiment, COALESCE(c.n, 0)::BIGINT AS n,
  (SELECT COUNT(*) FROM labelled)::BIGINT AS total,
  CASE WHEN (SELECT COUNT(*) FROM labelled) = 0 THEN NULL
       ELSE COALESCE(c.n, 0) / (SELECT COUNT(*) FROM labelled) END AS share
FROM (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) g(sentiment)
LEFT JOIN (SELECT sentiment, COUNT(*) AS n FROM labelled GROUP BY sentiment) c ON c.sentiment = g.sentiment"""
KEYWORD_LABEL_DISTRIBUTION = """WITH rows AS (SELECT DISTINCT post_id, keyword, sentiment FROM sentiment_labels)
SELECT k.keyword, g.sentiment, COUNT(r.post_id)::BIGINT AS n, COUNT(r.post_id) / ANY_VALUE(k.kn) AS share
FROM (SELECT keyword, COUNT(*) AS kn FROM rows GROUP BY keyword) k
CROSS JOIN (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) g(sentiment)
LEFT JOIN rows r ON r.keyword = k.keyword AND r.sentiment = g.sentiment
GROUP BY k.keyword, g.sentiment"""
TO_CORPUS = _with(CORPUS) + "SELECT NULL::VARCHAR AS keyword, NULL::VARCHAR AS sentiment, id, text FROM corpus"
FILTER_REPOSTS = """SELECT DISTINCT id, user_id, retweeted_user_id FROM archived_posts
WHERE retweeted_user_id IS NOT NULL"""
FILTER_LEVEL = """SELECT DISTINCT id, filter_level FROM archived_posts WHERE filter_level IN ('low', 'medium')"""
ATTACH_HOSTED_SCORES = _with(CORPUS, LABELLED) + """, best AS (
  SELECT post_id, arg_max(score, scored_at) AS score, arg_max(magnitude, scored_at) AS magnitude
  FROM hosted_scores WHERE score IS NOT NULL GROUP BY post_id
)
SELECT l.text, l.sentiment, l.id, b.score, b.magnitude, l.keyword
FROM labelled l LEFT JOIN best b ON b.post_id = l.id"""
CONSTANT_BASELINE = _with(CORPUS, LABELLED) + """SELECT COUNT(*)::BIGINT AS n,
  COUNT(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE sentiment = 'neutral') / COUNT(*) END AS accuracy
FROM labelled WHERE sentiment IN ('positive', 'negative', 'neutral')"""
FIT_MULTINOMIAL_NB = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL) + \
    "SELECT sentiment, term_id, log_prior, log_theta FROM model"
PREDICT_SENTIMENT = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT) + \
    "SELECT id, sentiment FROM predicted"
INFER_TOPICS = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + "SELECT id, topic_id, weight FROM doc_topics"
TOP_TERMS = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + "SELECT topic_id, rank, term, weight FROM top"
TOPIC_PREVALENCE = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + """SELECT t.topic_id,
  COALESCE(SUM(d.weight), 0) AS weight,
  COALESCE(SUM(d.weight), 0) / (SELECT SUM(weight) FROM doc_topics) AS share
FROM (SELECT range::INTEGER AS topic_id FROM range(10)) t LEFT JOIN doc_topics d ON d.topic_id = t.topic_id
GROUP BY t.topic_id"""
SENTIMENT_BY_TOPIC = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT, FIXED_TOPICS) + \
    """SELECT t.topic_id, g.sentiment, COALESCE(SUM(d.weight), 0) AS weight
FROM (SELECT range::INTEGER AS topic_id FROM range(10)) t
CROSS JOIN (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) g(sentiment)
LEFT JOIN (SELECT d.topic_id, d.weight, p.sentiment FROM doc_topics d JOIN predicted p ON p.id = d.id) d
  ON d.topic_id = t.topic_id AND d.sentiment = g.sentiment
GROUP BY t.topic_id, g.sentiment"""


DAYS = """days AS (
  SELECT DISTINCT ON (id) id,
         CAST(try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS DATE) AS day
  FROM archived_posts
)"""
TOPIC_SENTIMENT_TREND = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT, FIXED_TOPICS,
                              DAYS) + """, per_day AS (
  SELECT d.day, COUNT(*) AS posts FROM corpus c JOIN days d ON d.id = c.id GROUP BY d.day
), cell AS (
  SELECT dy.day, dt.topic_id, p.sentiment, SUM(dt.weight) AS w
  FROM doc_topics dt JOIN predicted p ON p.id = dt.id JOIN days dy ON dy.id = dt.id
  GROUP BY dy.day, dt.topic_id, p.sentiment
)
SELECT g.day, t.topic_id,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment = 'positive'), 0) AS w_positive,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment = 'neutral'), 0) AS w_neutral,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment = 'negative'), 0) AS w_negative,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment = 'irrelevant'), 0) AS w_irrelevant,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment IN ('positive', 'neutral', 'negative', 'irrelevant')), 0) AS total,
  COALESCE(SUM(c.w) FILTER (WHERE c.sentiment IN ('positive', 'neutral', 'negative', 'irrelevant')), 0)
    / ANY_VALUE(g.posts) AS share
FROM per_day g CROSS JOIN (SELECT range::INTEGER AS topic_id FROM range(10)) t
LEFT JOIN cell c ON c.day IS NOT DISTINCT FROM g.day AND c.topic_id = t.topic_id
GROUP BY g.day, t.topic_id"""

KEYWORD_TOPIC_MAP = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + f""", phrases AS (
  SELECT keyword, list_distinct(list_filter(list_transform(string_split(keyword, ' '),
           lambda p: lower(regexp_replace(p, '^[{WS}]+|[{WS}]+$', '', 'g'))), lambda p: p <> '')) AS words
  FROM (SELECT DISTINCT keyword FROM sentiment_labels)
), post_words AS (
  SELECT id, list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS words FROM corpus
), hits AS (
  SELECT DISTINCT p.keyword, w.id FROM phrases p JOIN post_words w
    ON len(p.words) > 0 AND list_has_all(w.words, p.words)
), per AS (
  SELECT h.keyword, d.topic_id, COUNT(*)::BIGINT AS posts, SUM(d.weight) AS weight
  FROM hits h JOIN doc_topics d ON d.id = h.id GROUP BY h.keyword, d.topic_id
)
SELECT keyword, topic_id, posts, weight, weight / SUM(weight) OVER (PARTITION BY keyword) AS share FROM per"""

SCORED = """scored AS (
  SELECT l.text, l.sentiment, l.id, b.score, b.magnitude, l.keyword FROM labelled l LEFT JOIN (
    SELECT post_id, arg_max(score, scored_at) AS score, arg_max(magnitude, scored_at) AS magnitude
    FROM hosted_scores WHERE score IS NOT NULL GROUP BY post_id) b ON b.post_id = l.id
)"""
LABEL_BY_SIGN = _with(CORPUS, LABELLED, SCORED) + """SELECT id, keyword, sentiment, score, magnitude,
  CASE WHEN score IS NULL THEN NULL WHEN score < 0 THEN 'negative' ELSE 'positive' END AS label_sign,
  CASE WHEN score IS NULL OR magnitude IS NULL THEN NULL WHEN magnitude < 0.9 THEN 'neutral'
       WHEN score < 0 THEN 'negative' ELSE 'positive' END AS label_gated
FROM scored"""
FILTER_LABELLED = _with(CORPUS, LABELLED, SCORED) + """SELECT * FROM scored
WHERE sentiment IN ('positive', 'negative', 'neutral') AND score IS NOT NULL AND magnitude IS NOT NULL"""
SCORE_PROFILE = _with(CORPUS, LABELLED, SCORED) + """SELECT sentiment, COUNT(*)::BIGINT AS n,
  MIN(score) AS min_score, AVG(score) AS avg_score, MAX(score) AS max_score,
  MIN(magnitude) AS min_magnitude, AVG(magnitude) AS avg_magnitude, MAX(magnitude) AS max_magnitude
FROM scored WHERE score IS NOT NULL AND magnitude IS NOT NULL GROUP BY sentiment"""

POSTS = """posts AS (SELECT DISTINCT ON (id) * FROM archived_posts)"""
FILTER_FOLLOW = _with(POSTS) + """, u AS (SELECT DISTINCT unnest(follow) AS a FROM subscriptions)
SELECT id, user_id, CASE WHEN user_id IN (SELECT a FROM u) THEN 'author'
                         WHEN in_reply_to_user_id IN (SELECT a FROM u) THEN 'reply' ELSE 'repost' END AS matched_by
FROM posts WHERE user_id IN (SELECT a FROM u) OR in_reply_to_user_id IN (SELECT a FROM u)
   OR retweeted_user_id IN (SELECT a FROM u)"""
FILTER_TRACK = _with(POSTS) + f""", phrases AS (
  SELECT list_distinct(list_filter(list_transform(string_split(keyword, ' '),
           lambda p: lower(regexp_replace(p, '^[{WS}]+|[{WS}]+$', '', 'g'))), lambda p: p <> '')) AS words
  FROM (SELECT DISTINCT keyword FROM sentiment_labels)
), post_words AS (
  SELECT id, list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS words
  FROM posts WHERE text IS NOT NULL
)
SELECT DISTINCT w.id FROM post_words w JOIN phrases p ON len(p.words) > 0 AND list_has_all(w.words, p.words)"""
FILTER_LOCATIONS = _with(POSTS) + """, boxes AS (
  SELECT DISTINCT l[4 * i + 1] AS west, l[4 * i + 2] AS south, l[4 * i + 3] AS east, l[4 * i + 4] AS north
  FROM (SELECT locations AS l, unnest(range(len(locations) // 4)) AS i FROM subscriptions
        WHERE locations IS NOT NULL AND len(locations) >= 4)
)
SELECT p.id, p.lon, p.lat, COUNT(*)::BIGINT AS boxes FROM posts p JOIN boxes b
  ON p.lon >= b.west AND p.lon <= b.east AND p.lat >= b.south AND p.lat <= b.north
WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL GROUP BY p.id, p.lon, p.lat"""
TIMELINE = """edges AS (SELECT DISTINCT user_id, followed_id FROM follows
), owners AS (SELECT DISTINCT unnest(follow) AS owner FROM subscriptions WHERE stream_type = 'site'
), circle AS (
  SELECT owner, owner AS account FROM owners WHERE owner IS NOT NULL
  UNION SELECT o.owner, e.followed_id FROM owners o JOIN edges e ON e.user_id = o.owner
), timeline AS (
  SELECT c.owner AS owner_id, p.id, p.user_id AS author_id, p.in_reply_to_user_id
  FROM circle c JOIN posts p ON p.user_id = c.account
)"""
FILTER_TIMELINE = _with(POSTS, TIMELINE) + "SELECT owner_id, id, author_id FROM timeline"
FILTER_REPLIES = _with(POSTS, TIMELINE) + """SELECT t.owner_id, t.id, t.author_id, t.in_reply_to_user_id
FROM timeline t WHERE t.in_reply_to_user_id IS NULL OR (
  EXISTS (SELECT 1 FROM circle c WHERE c.owner = t.owner_id AND c.account = t.author_id) AND
  EXISTS (SELECT 1 FROM circle c WHERE c.owner = t.owner_id AND c.account = t.in_reply_to_user_id))"""

BOUNDED = """bounded AS (
  SELECT (row_number() OVER (ORDER BY cf DESC, term) - 1)::INTEGER AS term_id, term, cf, df FROM (
    SELECT term, cf, df FROM (
      SELECT term, SUM(c)::BIGINT AS cf, COUNT(*)::BIGINT AS df FROM (
        SELECT id, term, COUNT(*) AS c FROM (SELECT id, unnest(topic_tokens) AS term FROM topic) GROUP BY id, term
      ) GROUP BY term
    ) WHERE df >= 2 AND df <= 0.95 * (SELECT COUNT(*) FROM corpus)
    ORDER BY cf DESC, term LIMIT 1000)
)"""
BOUNDED_VOCABULARY = _with(CORPUS, CLEAN, TOKENS, BOUNDED) + "SELECT term_id, term, cf, df FROM bounded"
TFIDF_FEATURES = _with(CORPUS, CLEAN, TOKENS, BOUNDED) + """, raw AS (
  SELECT p.id, b.term_id,
         COUNT(*) * (ln((1.0 + (SELECT COUNT(*) FROM corpus)) / (1.0 + ANY_VALUE(b.df))) + 1) AS raw
  FROM (SELECT id, unnest(topic_tokens) AS term FROM topic) p JOIN bounded b ON b.term = p.term
  GROUP BY p.id, b.term_id
)
SELECT id, term_id, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw"""
PRUNE_TOKENS = _with(CORPUS, CLEAN, TOKENS, VOCAB) + """, v AS (SELECT list(term) AS terms FROM vocab)
SELECT t.id, list_filter(t.topic_tokens, lambda x: list_contains(v.terms, x)) AS tokens FROM topic t, v"""
CORPUS_SUMMARY = _with(CORPUS, CLEAN, TOKENS, VOCAB, BOUNDED) + """, tc AS (
  SELECT p.id, v.term_id FROM (SELECT id, unnest(topic_tokens) AS term FROM topic) p
  JOIN vocab v ON v.term = p.term GROUP BY p.id, v.term_id
)
SELECT (SELECT COUNT(*) FROM corpus)::BIGINT AS docs,
  ((SELECT COUNT(*) FROM corpus) - (SELECT COUNT(DISTINCT id) FROM tc))::BIGINT AS empty_docs,
  (SELECT SUM(len(topic_tokens)) FROM topic)::BIGINT AS tokens,
  (SELECT COUNT(DISTINCT term) FROM (SELECT unnest(topic_tokens) AS term FROM topic))::BIGINT AS distinct_terms,
  (SELECT COUNT(*) FROM vocab)::BIGINT AS vocabulary,
  (SELECT COUNT(*) FROM bounded)::BIGINT AS bounded_vocabulary,
  (SELECT COUNT(*) FROM tc)::BIGINT AS nonzeros"""
MARK_NEGATION = _with(CORPUS, CLEAN, TOKENS) + """, neg AS (SELECT list(term) AS n FROM lexicon WHERE kind = 'negator'
), firsts AS (
  SELECT t.id, t.tokens, list_min(list_filter(list_transform(t.tokens,
           lambda x, i: CASE WHEN list_contains(neg.n, x) OR contains(x, 'n''t') THEN i END),
           lambda i: i IS NOT NULL)) AS f
  FROM tokenized t, neg
)
SELECT id, list_transform(tokens, lambda x, i: CASE WHEN f IS NOT NULL AND i > f THEN x || '_NEG' ELSE x END) AS tokens
FROM firsts"""

REPORT = """report AS (
  SELECT b.topic_id, array_to_string(list(t.term ORDER BY t.rank), ', ') AS terms,
         ANY_VALUE(b.w_positive) AS w_positive, ANY_VALUE(b.w_neutral) AS w_neutral,
         ANY_VALUE(b.w_negative) AS w_negative, ANY_VALUE(b.w_irrelevant) AS w_irrelevant
  FROM (
    SELECT g.topic_id,
      COALESCE(SUM(d.weight) FILTER (WHERE p.sentiment = 'positive'), 0) AS w_positive,
      COALESCE(SUM(d.weight) FILTER (WHERE p.sentiment = 'neutral'), 0) AS w_neutral,
      COALESCE(SUM(d.weight) FILTER (WHERE p.sentiment = 'negative'), 0) AS w_negative,
      COALESCE(SUM(d.weight) FILTER (WHERE p.sentiment = 'irrelevant'), 0) AS w_irrelevant
    FROM (SELECT range::INTEGER AS topic_id FROM range(10)) g
    LEFT JOIN doc_topics d ON d.topic_id = g.topic_id LEFT JOIN predicted p ON p.id = d.id
    GROUP BY g.topic_id) b JOIN top t ON t.topic_id = b.topic_id
  GROUP BY b.topic_id
), report_full AS (
  SELECT *, w_positive + w_neutral + w_negative + w_irrelevant AS total FROM report
)"""
ANALYSIS = (CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT, FIXED_TOPICS, REPORT)
SENTIMENT_TOPIC_REPORT = _with(*ANALYSIS) + """SELECT topic_id, terms, w_positive, w_neutral, w_negative,
  w_irrelevant, total,
  CASE WHEN total = 0 THEN NULL ELSE 100 * w_positive / total END AS pct_positive,
  CASE WHEN total = 0 THEN NULL ELSE 100 * w_neutral / total END AS pct_neutral,
  CASE WHEN total = 0 THEN NULL ELSE 100 * w_negative / total END AS pct_negative,
  CASE WHEN total = 0 THEN NULL ELSE 100 * w_irrelevant / total END AS pct_irrelevant,
  100 * total / (SELECT COUNT(*) FROM corpus) AS pct_posts
FROM report_full"""
TOPIC_OPINION = _with(*ANALYSIS) + """SELECT topic_id, total / (SELECT COUNT(*) FROM corpus) AS prevalence,
  CASE WHEN w_positive + w_negative = 0 THEN NULL ELSE w_positive / (w_positive + w_negative) END AS polarity,
  CASE WHEN w_positive + w_negative + w_neutral = 0 THEN NULL
       ELSE (w_positive + w_negative) / (w_positive + w_negative + w_neutral) END AS subjectivity
FROM report_full"""
LABEL_TOPICS = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + """, labels AS (
  SELECT topic_id, list(term ORDER BY rank) AS terms FROM top GROUP BY topic_id
)
SELECT d.id, d.topic_id, d.weight, l.terms, array_to_string(l.terms, ', ') AS label
FROM doc_topics d JOIN labels l ON l.topic_id = d.topic_id"""
TOPIC_OVERLAP = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + """SELECT a.range::INTEGER AS topic_a,
  b.range::INTEGER AS topic_b,
  (SELECT COUNT(*) FROM top x JOIN top y ON x.term = y.term WHERE x.topic_id = a.range AND y.topic_id = b.range)::BIGINT
    AS shared
FROM range(10) a, range(10) b WHERE a.range < b.range"""
TOPIC_DISTANCES = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + """SELECT a.topic_id AS topic_a, b.topic_id AS topic_b,
  SUM(0.5 * (CASE WHEN a.weight > 0 THEN a.weight * ln(a.weight / ((a.weight + b.weight) / 2)) ELSE 0 END
           + CASE WHEN b.weight > 0 THEN b.weight * ln(b.weight / ((a.weight + b.weight) / 2)) ELSE 0 END)) AS jsd
FROM phi a JOIN phi b ON a.term_id = b.term_id AND a.topic_id < b.topic_id
GROUP BY a.topic_id, b.topic_id"""
TERM_RELEVANCE = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + """, pw AS (
  SELECT term_id, cf / SUM(cf) OVER () AS p FROM vocab WHERE term_id < 1000
), rel AS (
  SELECT f.topic_id, f.term, 0.5 * ln(f.weight) + 0.5 * ln(f.weight / pw.p) AS relevance
  FROM phi f JOIN pw ON pw.term_id = f.term_id
)
SELECT topic_id, term, relevance,
  (row_number() OVER (PARTITION BY topic_id ORDER BY relevance DESC, term))::INTEGER AS rank FROM rel"""
KEYWORD_SENTIMENT_SHARE = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT) + f""", phrases AS (
  SELECT keyword, list_distinct(list_filter(list_transform(string_split(keyword, ' '),
           lambda p: lower(regexp_replace(p, '^[{WS}]+|[{WS}]+$', '', 'g'))), lambda p: p <> '')) AS words
  FROM (SELECT DISTINCT keyword FROM sentiment_labels)
), post_words AS (
  SELECT id, list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+')) AS words FROM corpus
), hits AS (
  SELECT DISTINCT p.keyword, w.id FROM phrases p JOIN post_words w
    ON len(p.words) > 0 AND list_has_all(w.words, p.words)
)
SELECT k.keyword, g.sentiment, COUNT(pr.id)::BIGINT AS n,
  CASE WHEN ANY_VALUE(k.m) = 0 THEN NULL ELSE COUNT(pr.id) / ANY_VALUE(k.m) END AS share
FROM (SELECT p.keyword, COUNT(h.id) AS m FROM phrases p LEFT JOIN hits h ON h.keyword = p.keyword
      GROUP BY p.keyword) k
CROSS JOIN (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) g(sentiment)
LEFT JOIN hits h ON h.keyword = k.keyword
LEFT JOIN predicted pr ON pr.id = h.id AND pr.sentiment = g.sentiment
GROUP BY k.keyword, g.sentiment"""
DISTRIBUTION_DRIFT = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, PREDICT) + """, b AS (
  SELECT sentiment, COUNT(*) / (SELECT COUNT(*) FROM labelled) AS s FROM labelled GROUP BY sentiment
), c AS (
  SELECT sentiment, COUNT(*) / (SELECT COUNT(*) FROM predicted) AS s FROM predicted GROUP BY sentiment
)
SELECT g.sentiment,
  CASE WHEN (SELECT COUNT(*) FROM labelled) = 0 THEN NULL ELSE COALESCE(b.s, 0) END AS baseline_share,
  CASE WHEN (SELECT COUNT(*) FROM predicted) = 0 THEN NULL ELSE COALESCE(c.s, 0) END AS current_share,
  (CASE WHEN (SELECT COUNT(*) FROM predicted) = 0 THEN NULL ELSE COALESCE(c.s, 0) END)
   - (CASE WHEN (SELECT COUNT(*) FROM labelled) = 0 THEN NULL ELSE COALESCE(b.s, 0) END) AS change
FROM (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) g(sentiment)
LEFT JOIN b ON b.sentiment = g.sentiment LEFT JOIN c ON c.sentiment = g.sentiment"""

FILTER_LANGUAGE = "SELECT * FROM archived_posts WHERE lang = 'en' AND text IS NOT NULL"
BERNOULLI = """b_model AS (
  SELECT n.sentiment, v.term_id,
         ln((n.n + 0.5) / ((SELECT SUM(n) FROM n_c) + 0.5 * (SELECT COUNT(*) FROM n_c))) AS log_prior,
         ln((COALESCE(d.d, 0) + 0.5) / (n.n + 1.0)) AS log_p,
         ln(1 - (COALESCE(d.d, 0) + 0.5) / (n.n + 1.0)) AS log_absent
  FROM n_c n CROSS JOIN vocab v LEFT JOIN d ON d.sentiment = n.sentiment AND d.term_id = v.term_id
)"""
FIT_BERNOULLI_NB = _with(CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, BERNOULLI) + \
    "SELECT sentiment, term_id, log_prior, log_p, log_absent FROM b_model"
TOPIC_TERM_GRAPH = _with(CORPUS, CLEAN, TOKENS, VOCAB, FIXED_TOPICS) + \
    "SELECT topic_id, term, 100 * weight AS weight FROM top"
SCALE_TOPIC_METRICS = _with(*ANALYSIS) + """, op AS (
  SELECT topic_id, total / (SELECT COUNT(*) FROM corpus) AS prevalence,
    CASE WHEN w_positive + w_negative = 0 THEN NULL ELSE w_positive / (w_positive + w_negative) END AS polarity,
    CASE WHEN w_positive + w_negative + w_neutral = 0 THEN NULL
         ELSE (w_positive + w_negative) / (w_positive + w_negative + w_neutral) END AS subjectivity
  FROM report_full
), mm AS (
  SELECT MAX(prevalence) AS pmax, MIN(polarity) AS qmin, MAX(polarity) AS qmax,
         MIN(subjectivity) AS smin, MAX(subjectivity) AS smax FROM op
)
SELECT topic_id,
  CASE WHEN pmax = 0 THEN NULL ELSE prevalence / pmax * 2000 END AS size,
  CASE WHEN qmax - qmin = 0 THEN NULL ELSE 120 * (polarity - qmin) / (qmax - qmin) END AS hue,
  CASE WHEN smax - smin = 0 THEN NULL ELSE 0.2 + 0.8 * (subjectivity - smin) / (smax - smin) END AS saturation
FROM op, mm"""
ROUTE_MESSAGES = """SELECT topic, partition, "offset",
  CASE WHEN value IS NULL OR NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'invalid'
       WHEN list_contains(json_keys(value), 'delete') THEN 'delete'
       WHEN list_contains(json_keys(value), 'limit') THEN 'limit'
       WHEN list_contains(json_keys(value), 'warning') THEN 'warning'
       WHEN list_contains(json_keys(value), 'disconnect') THEN 'disconnect'
       WHEN list_contains(json_keys(value), 'event') THEN 'event'
       WHEN list_contains(json_keys(value), 'direct_message') THEN 'direct_message'
       WHEN list_contains(json_keys(value), 'friends') THEN 'friends'
       WHEN list_contains(json_keys(value), 'id') OR list_contains(json_keys(value), 'id_str') THEN 'status'
       ELSE 'invalid' END AS kind
FROM feed_messages"""

PARSE_POSTS = """WITH m AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN json_keys(value) END AS k
  FROM feed_messages
), ok AS (
  SELECT *, COALESCE(
      CASE WHEN regexp_full_match(json_extract_string(value, '$.id_str'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(value, '$.id_str') AS BIGINT) END,
      CASE WHEN regexp_full_match(json_extract_string(value, '$.id'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(value, '$.id') AS BIGINT) END) AS pid
  FROM m
  WHERE k IS NOT NULL
    AND NOT list_has_any(k, ['delete', 'limit', 'warning', 'disconnect', 'event', 'direct_message', 'friends'])
    AND json_type(value, '$.text') = 'VARCHAR'
)
SELECT topic, partition, "offset", pid AS id,
  CAST(try_strptime(json_extract_string(value, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS TIMESTAMP) AS created_at,
  json_extract_string(value, '$.text') AS text, json_extract_string(value, '$.lang') AS lang,
  TRY_CAST(json_extract_string(value, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(value, '$.user.name') AS user_name,
  json_extract_string(value, '$.user.screen_name') AS screen_name,
  TRY_CAST(json_extract_string(value, '$.in_reply_to_user_id') AS BIGINT) AS in_reply_to_user_id,
  TRY_CAST(json_extract_string(value, '$.retweeted_status.user.id') AS BIGINT) AS retweeted_user_id,
  COALESCE(json_extract_string(value, '$.entities.hashtags[*].text'), []::VARCHAR[]) AS hashtags,
  COALESCE(list_transform(json_extract_string(value, '$.entities.user_mentions[*].id'),
                          lambda x: TRY_CAST(x AS BIGINT)), []::BIGINT[]) AS mention_ids,
  COALESCE(json_extract_string(value, '$.entities.urls[*].url'), []::VARCHAR[]) AS urls,
  TRY_CAST(json_extract_string(value, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
  TRY_CAST(json_extract_string(value, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat,
  json_extract_string(value, '$.filter_level') AS filter_level,
  arrived_at AS stored_at
FROM ok WHERE pid IS NOT NULL"""

# The viewer sessions: parsed feed posts numbered per session, analysed with the archive's models.
SESSIONS = f"""fposts AS (
  SELECT topic AS stream_id, stored_at AS ts, text, user_name,
         row_number() OVER (PARTITION BY topic ORDER BY stored_at, partition, "offset") AS seq
  FROM ({PARSE_POSTS})
), f_clean AS (
  SELECT stream_id, seq, array_to_string(list_filter(
      regexp_split_to_array(regexp_replace(text, 'http[^{WS}]+', '', 'g'), '[{WS}!"#'',.:-@]+'),
      lambda x: regexp_full_match(x, '\\p{{L}}+')), ' ') AS clean
  FROM fposts
), f_tok AS (
  SELECT stream_id, seq, list_filter(regexp_extract_all(lower(clean), '[\\p{{L}}\\p{{N}}_]+'),
                                     lambda x: length(x) >= 3) AS tokens
  FROM f_clean
), f_topic AS (
  SELECT f.stream_id, f.seq, list_filter(f.tokens, lambda x: NOT list_contains(s.stop, x)) AS topic_tokens
  FROM f_tok f, stops s
), f_feat AS (
  SELECT DISTINCT t.stream_id, t.seq, v.term_id
  FROM (SELECT stream_id, seq, unnest(tokens) AS term FROM f_tok) t JOIN vocab v ON v.term = t.term
), f_scores AS (
  SELECT p.stream_id, p.seq, pr.sentiment, pr.log_prior + COALESCE(SUM(m.log_theta), 0) AS score
  FROM fposts p CROSS JOIN (SELECT DISTINCT sentiment, log_prior FROM model) pr
  LEFT JOIN f_feat f ON f.stream_id = p.stream_id AND f.seq = p.seq
  LEFT JOIN model m ON m.sentiment = pr.sentiment AND m.term_id = f.term_id
  GROUP BY p.stream_id, p.seq, pr.sentiment, pr.log_prior
), f_pred AS (
  SELECT stream_id, seq, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY stream_id, seq ORDER BY round(score, 9) DESC, sentiment) AS rk
    FROM f_scores) WHERE rk = 1
), f_terms AS (
  SELECT stream_id, seq, unnest(topic_tokens) AS term FROM f_topic
), f_known AS (
  SELECT stream_id, seq, COUNT(*) AS n FROM f_terms WHERE term IN (SELECT term FROM phi) GROUP BY stream_id, seq
), f_sums AS (
  SELECT t.stream_id, t.seq, q.topic_id, SUM(q.q) AS s FROM f_terms t JOIN q ON q.term = t.term
  GROUP BY t.stream_id, t.seq, q.topic_id
), f_dense AS (
  SELECT p.stream_id, p.seq, g.topic_id, pr.sentiment,
         CASE WHEN k.n IS NULL THEN 0.1 ELSE COALESCE(s.s, 0) / k.n END AS raw_weight
  FROM fposts p CROSS JOIN (SELECT range::INTEGER AS topic_id FROM range(10)) g
  JOIN f_pred pr ON pr.stream_id = p.stream_id AND pr.seq = p.seq
  LEFT JOIN f_known k ON k.stream_id = p.stream_id AND k.seq = p.seq
  LEFT JOIN f_sums s ON s.stream_id = p.stream_id AND s.seq = p.seq AND s.topic_id = g.topic_id
), f_w AS (
  SELECT stream_id, seq, topic_id, sentiment, raw_weight >= 0.01 AS present,
         CASE WHEN raw_weight >= 0.01 THEN raw_weight ELSE 0 END AS w
  FROM f_dense
), win_topic AS (
  SELECT stream_id, seq, topic_id, LEAST(seq, 200) AS n,
    SUM(CASE WHEN present THEN 1 ELSE 0 END) OVER w AS present_n,
    SUM(w) OVER w AS sw,
    SUM(CASE WHEN sentiment = 'positive' THEN w ELSE 0 END) OVER w AS s_pos,
    SUM(CASE WHEN sentiment = 'negative' THEN w ELSE 0 END) OVER w AS s_neg,
    SUM(CASE WHEN sentiment = 'neutral' THEN w ELSE 0 END) OVER w AS s_neu,
    SUM(CASE WHEN sentiment = 'irrelevant' THEN w ELSE 0 END) OVER w AS s_irr
  FROM f_w WINDOW w AS (PARTITION BY stream_id, topic_id ORDER BY seq ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
), win_label AS (
  SELECT stream_id, seq, LEAST(seq, 200) AS n,
    COUNT(*) FILTER (WHERE sentiment = 'positive') OVER w AS c_pos,
    COUNT(*) FILTER (WHERE sentiment = 'negative') OVER w AS c_neg,
    COUNT(*) FILTER (WHERE sentiment = 'neutral') OVER w AS c_neu,
    COUNT(*) FILTER (WHERE sentiment = 'irrelevant') OVER w AS c_irr
  FROM f_pred WINDOW w AS (PARTITION BY stream_id ORDER BY seq ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
), pol AS (
  SELECT stream_id, seq, CASE WHEN c_pos + c_neg = 0 THEN NULL ELSE 100.0 * c_pos / (c_pos + c_neg) END AS polarity
  FROM win_label
), tpol AS (
  SELECT stream_id, seq, topic_id,
    CASE WHEN s_pos + s_neg = 0 THEN 0 ELSE round(round(100 * s_pos / (s_pos + s_neg), 9))::BIGINT END AS polarity
  FROM win_topic WHERE present_n > 0
)"""
SESSION_CTES = (CORPUS, CLEAN, TOKENS, VOCAB, LABELLED, FEATURES, NB_MODEL, FIXED_TOPICS, SESSIONS)
ROLLING_SENTIMENT_SHARE = _with(*SESSION_CTES) + """SELECT stream_id, seq, n::BIGINT AS n,
  100.0 * c_pos / n AS pct_positive, 100.0 * c_neg / n AS pct_negative,
  100.0 * c_neu / n AS pct_neutral, 100.0 * c_irr / n AS pct_irrelevant FROM win_label"""
ROLLING_POLARITY = _with(*SESSION_CTES) + "SELECT stream_id, seq, polarity FROM pol"
ROLLING_TOPIC_SHARE = _with(*SESSION_CTES) + """SELECT stream_id, seq, topic_id, 100 * sw / n AS share
FROM win_topic WHERE present_n > 0"""
ROLLING_SENTIMENT_BY_TOPIC = _with(*SESSION_CTES) + """SELECT stream_id, seq, topic_id, l.sentiment,
  100 * CASE l.sentiment WHEN 'positive' THEN s_pos WHEN 'negative' THEN s_neg
                         WHEN 'neutral' THEN s_neu ELSE s_irr END / n AS share
FROM win_topic CROSS JOIN (VALUES ('positive'), ('negative'), ('neutral'), ('irrelevant')) l(sentiment)
WHERE present_n > 0"""
ROLLING_TOPIC_POLARITY = _with(*SESSION_CTES) + "SELECT stream_id, seq, topic_id, polarity FROM tpol"
METRIC_SHIFTS = _with(*SESSION_CTES) + """SELECT a.stream_id, a.seq, a.polarity, b.polarity AS previous,
  a.polarity - b.polarity AS change
FROM pol a JOIN pol b ON b.stream_id = a.stream_id AND b.seq = a.seq - 200
WHERE a.polarity IS NOT NULL AND b.polarity IS NOT NULL AND abs(a.polarity - b.polarity) >= 25"""
METRIC_SERIES = _with(*SESSION_CTES) + """SELECT p.stream_id, p.seq, f.ts, 'polarity' AS metric, NULL::INTEGER AS topic_id,
  p.polarity AS value FROM pol p JOIN fposts f ON f.stream_id = p.stream_id AND f.seq = p.seq WHERE p.polarity IS NOT NULL
UNION ALL
SELECT t.stream_id, t.seq, f.ts, 'topic_share', t.topic_id, 100 * t.sw / t.n
FROM win_topic t JOIN fposts f ON f.stream_id = t.stream_id AND f.seq = t.seq WHERE t.present_n > 0
UNION ALL
SELECT t.stream_id, t.seq, f.ts, 'topic_polarity', t.topic_id, t.polarity::DOUBLE
FROM tpol t JOIN fposts f ON f.stream_id = t.stream_id AND f.seq = t.seq"""
RECENT_POSTS = f"""WITH fposts AS (
  SELECT topic AS stream_id, user_name, text,
         row_number() OVER (PARTITION BY topic ORDER BY stored_at, partition, "offset") AS seq
  FROM ({PARSE_POSTS})
)
SELECT stream_id, rk::INTEGER AS rank, seq, user_name, text FROM (
  SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY seq DESC) AS rk FROM fposts) WHERE rk <= 200"""

WINDOW_SNAPSHOT = f"""WITH fposts AS (
  SELECT topic AS stream_id, row_number() OVER (PARTITION BY topic ORDER BY stored_at, partition, "offset") AS seq
  FROM ({PARSE_POSTS})
)
SELECT stream_id, at_seq, s AS seq FROM (
  SELECT stream_id, seq AS at_seq, unnest(range(greatest(1, seq - 199), seq + 1)) AS s FROM fposts)"""
ARRIVAL_RATE = f"""WITH p AS (
  SELECT topic AS stream_id, date_trunc('hour', stored_at) AS h FROM ({PARSE_POSTS})
), span AS (
  SELECT stream_id, min(h) AS a, max(h) AS b FROM p GROUP BY stream_id
), grid AS (
  SELECT stream_id, unnest(range(a, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS window_start FROM span
)
SELECT g.stream_id, g.window_start, COUNT(p.h)::BIGINT AS n
FROM grid g LEFT JOIN p ON p.stream_id = g.stream_id AND p.h = g.window_start
GROUP BY g.stream_id, g.window_start"""
STREAM_WORD_COUNTS = f"""SELECT date_trunc('hour', stored_at) AS window_start, word, COUNT(*)::BIGINT AS n FROM (
  SELECT stored_at, unnest(string_split(text, ' ')) AS word FROM ({PARSE_POSTS})
) WHERE word <> '' GROUP BY 1, 2"""
REPLAY_ARCHIVE_STREAM = """SELECT row_number() OVER (ORDER BY stored_at, id) AS seq, id, stored_at, user_id, lang, text
FROM archived_posts"""

PUNCT = r"""!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~"""
VALENCE = f"""v_words AS (
  SELECT id, text, list_filter(regexp_split_to_array(text, '[{WS}]+'), lambda x: x <> '') AS w FROM corpus
), v_tok AS (
  SELECT id, unnest(w) AS piece, generate_subscripts(w, 1) AS pos FROM v_words
), v_keyed AS (
  SELECT id, pos, regexp_replace(piece, '^[{PUNCT}]+|[{PUNCT}]+$', '', 'g') AS stripped FROM v_tok
), v_key AS (
  SELECT id, pos, lower(stripped) AS key, (stripped = upper(stripped) AND stripped <> lower(stripped)) AS caps
  FROM v_keyed
), v_post AS (
  SELECT c.id, regexp_matches(c.text, '\\p{{Ll}}') AS has_lower,
         least(4, length(c.text) - length(replace(c.text, '!', ''))) AS excl,
         (SELECT min(k.pos) FROM v_key k WHERE k.id = c.id AND k.key = 'but') AS but_pos
  FROM corpus c
), v_match AS (
  SELECT k.id, k.pos, k.caps, l.valence FROM v_key k
  JOIN lexicon l ON l.term = k.key AND l.kind = 'word' AND l.valence IS NOT NULL
), v_boost AS (
  SELECT m.id, m.pos, SUM(CASE WHEN l.intensity > 1 THEN 0.293 WHEN l.intensity < 1 THEN -0.293 ELSE 0 END) AS b
  FROM v_match m JOIN v_key k ON k.id = m.id AND k.pos BETWEEN m.pos - 3 AND m.pos - 1
  JOIN lexicon l ON l.term = k.key AND l.kind = 'booster' GROUP BY m.id, m.pos
), v_neg AS (
  SELECT DISTINCT m.id, m.pos FROM v_match m JOIN v_key k ON k.id = m.id AND k.pos BETWEEN m.pos - 3 AND m.pos - 1
  JOIN lexicon l ON l.term = k.key AND l.kind = 'negator'
), v_contrib AS (
  SELECT m.id, m.pos, sign(m.valence) * (abs(m.valence) + COALESCE(b.b, 0)
           + CASE WHEN m.caps AND p.has_lower THEN 0.733 ELSE 0 END)
         * CASE WHEN n.id IS NOT NULL THEN -0.74 ELSE 1 END
         * CASE WHEN p.but_pos IS NULL THEN 1 WHEN m.pos < p.but_pos THEN 0.5 WHEN m.pos > p.but_pos THEN 1.5
                ELSE 1 END AS c
  FROM v_match m JOIN v_post p ON p.id = m.id
  LEFT JOIN v_boost b ON b.id = m.id AND b.pos = m.pos LEFT JOIN v_neg n ON n.id = m.id AND n.pos = m.pos
), v_agg AS (
  SELECT p.id, p.excl, COUNT(c.c) AS matched,
         CASE WHEN COUNT(c.c) = 0 THEN 0.0
              ELSE list_reduce(list(c.c ORDER BY c.pos) FILTER (WHERE c.c IS NOT NULL), lambda a, b: a + b) END AS s
  FROM v_post p LEFT JOIN v_contrib c ON c.id = p.id GROUP BY p.id, p.excl
), valence AS (
  SELECT id, matched::BIGINT AS matched,
         CASE WHEN matched = 0 THEN 0.0 ELSE s2 / sqrt(s2 * s2 + 15) END AS compound
  FROM (SELECT *, CASE WHEN s > 0 THEN s + 0.292 * excl WHEN s < 0 THEN s - 0.292 * excl ELSE s END AS s2
        FROM v_agg)
)"""
VALENCE_SCORES = _with(CORPUS, VALENCE) + "SELECT id, compound, matched FROM valence"
LABEL_BY_THRESHOLD = _with(CORPUS, VALENCE) + """SELECT id, compound,
  CASE WHEN compound <= -0.8 THEN 'negative' WHEN compound > 0.8 THEN 'positive' ELSE 'neutral' END AS sentiment
FROM valence"""
EVAL_ROWS = """ev AS (
  SELECT l.sentiment AS gold, v.compound,
         CASE WHEN v.compound <= -0.8 THEN 'negative' WHEN v.compound > 0.8 THEN 'positive' ELSE 'neutral' END AS pred
  FROM labelled l JOIN valence v ON v.id = l.id WHERE l.sentiment IN ('positive', 'negative', 'neutral')
)"""
CLASSIFIER_ACCURACY = _with(CORPUS, LABELLED, VALENCE, EVAL_ROWS) + """SELECT COUNT(*)::BIGINT AS n,
  COUNT(*) FILTER (WHERE pred = gold)::BIGINT AS correct,
  CASE WHEN COUNT(*) = 0 THEN NULL ELSE COUNT(*) FILTER (WHERE pred = gold) / COUNT(*) END AS accuracy FROM ev"""
CLASS_METRICS = _with(CORPUS, LABELLED, VALENCE, EVAL_ROWS) + """, c AS (
  SELECT g.sentiment, COUNT(*) FILTER (WHERE ev.gold = g.sentiment) AS support,
         COUNT(*) FILTER (WHERE ev.pred = g.sentiment) AS predicted,
         COUNT(*) FILTER (WHERE ev.gold = g.sentiment AND ev.pred = g.sentiment) AS correct
  FROM (VALUES ('positive'), ('negative'), ('neutral')) g(sentiment) LEFT JOIN ev ON TRUE GROUP BY g.sentiment
), r AS (
  SELECT *, CASE WHEN predicted = 0 THEN NULL ELSE correct / predicted END AS precision,
            CASE WHEN support = 0 THEN NULL ELSE correct / support END AS recall FROM c
)
SELECT sentiment, support::BIGINT AS support, predicted::BIGINT AS predicted, correct::BIGINT AS correct,
  precision, recall,
  CASE WHEN precision + recall = 0 THEN NULL ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r"""
GOLD_VS_PREDICTED = _with(CORPUS, LABELLED, VALENCE, EVAL_ROWS) + """SELECT g.sentiment,
  COUNT(*) FILTER (WHERE ev.gold = g.sentiment)::BIGINT AS gold_n,
  CASE WHEN (SELECT COUNT(*) FROM ev) = 0 THEN NULL
       ELSE COUNT(*) FILTER (WHERE ev.gold = g.sentiment) / (SELECT COUNT(*) FROM ev) END AS gold_share,
  COUNT(*) FILTER (WHERE ev.pred = g.sentiment)::BIGINT AS pred_n,
  CASE WHEN (SELECT COUNT(*) FROM ev) = 0 THEN NULL
       ELSE COUNT(*) FILTER (WHERE ev.pred = g.sentiment) / (SELECT COUNT(*) FROM ev) END AS pred_share
FROM (VALUES ('positive'), ('negative'), ('neutral')) g(sentiment) LEFT JOIN ev ON TRUE GROUP BY g.sentiment"""
THRESHOLD_SWEEP = _with(CORPUS, LABELLED, VALENCE, EVAL_ROWS) + """, sweep AS (
  SELECT t.t, COUNT(*) FILTER (WHERE (CASE WHEN ev.compound <= -t.t THEN 'negative'
                                          WHEN ev.compound > t.t THEN 'positive' ELSE 'neutral' END) = ev.gold) AS correct
  FROM (SELECT round(range * 0.05, 2)::DOUBLE AS t FROM range(20)) t LEFT JOIN ev ON TRUE GROUP BY t.t
)
SELECT t, correct::BIGINT AS correct,
  CASE WHEN (SELECT COUNT(*) FROM ev) = 0 THEN NULL ELSE correct / (SELECT COUNT(*) FROM ev) END AS accuracy,
  row_number() OVER (ORDER BY correct DESC, t) = 1 AS best
FROM sweep"""

POLARITY = """p_tok AS (
  SELECT id, unnest(string_split(lower(clean), ' ')) AS key, generate_subscripts(string_split(lower(clean), ' '), 1) AS pos
  FROM cleaned
), p_lex AS (
  SELECT * FROM lexicon WHERE NOT (kind = 'word' AND (polarity IS NULL OR subjectivity IS NULL))
                          AND NOT (kind = 'booster' AND intensity IS NULL)
), p_k AS (
  SELECT t.id, t.pos, l.kind, l.polarity, l.subjectivity, l.intensity FROM p_tok t JOIN p_lex l ON l.term = t.key
), p_m AS (
  SELECT m.id, m.pos,
    CASE WHEN b.id IS NOT NULL THEN greatest(-1.0, least(1.0, m.polarity * b.intensity)) ELSE m.polarity END AS p0,
    CASE WHEN b.id IS NOT NULL THEN greatest(0.0, least(1.0, m.subjectivity * b.intensity)) ELSE m.subjectivity END AS s0,
    (n1.id IS NOT NULL) OR (b.id IS NOT NULL AND n2.id IS NOT NULL) AS negated
  FROM p_k m
  LEFT JOIN p_k b ON b.id = m.id AND b.pos = m.pos - 1 AND b.kind = 'booster'
  LEFT JOIN p_k n1 ON n1.id = m.id AND n1.pos = m.pos - 1 AND n1.kind = 'negator'
  LEFT JOIN p_k n2 ON n2.id = m.id AND n2.pos = m.pos - 2 AND n2.kind = 'negator'
  WHERE m.kind = 'word'
), p_agg AS (
  SELECT c.id, COUNT(m.pos) AS n,
    list_reduce(list(CASE WHEN m.negated THEN m.p0 * -0.5 ELSE m.p0 END ORDER BY m.pos)
                FILTER (WHERE m.pos IS NOT NULL), lambda a, b: a + b) AS sp,
    list_reduce(list(m.s0 ORDER BY m.pos) FILTER (WHERE m.pos IS NOT NULL), lambda a, b: a + b) AS ss
  FROM corpus c LEFT JOIN p_m m ON m.id = c.id GROUP BY c.id
)"""
POLARITY_SUBJECTIVITY = _with(CORPUS, CLEAN, POLARITY) + """SELECT id,
  CASE WHEN n = 0 THEN 0.0 ELSE sp / n END AS polarity, CASE WHEN n = 0 THEN 0.0 ELSE ss / n END AS subjectivity
FROM p_agg"""

UNIGRAM = """u_rows AS (
  SELECT row_number() OVER () AS r, l.sentiment, t.tokens FROM labelled l JOIN tokenized t ON t.id = l.id
), u_neg AS (SELECT list(term) AS n FROM lexicon WHERE kind = 'negator'
), u_first AS (
  SELECT r, sentiment, tokens, list_min(list_filter(list_transform(tokens,
           lambda x, i: CASE WHEN list_contains(u_neg.n, x) OR contains(x, 'n''t') THEN i END),
           lambda i: i IS NOT NULL)) AS f
  FROM u_rows, u_neg
), u_marked AS (
  SELECT r, sentiment,
         list_transform(tokens, lambda x, i: CASE WHEN f IS NOT NULL AND i > f THEN x || '_NEG' ELSE x END) AS m
  FROM u_first
), u_vocab AS (
  SELECT term FROM (SELECT unnest(m) AS term FROM u_marked) GROUP BY term HAVING COUNT(*) >= 2
), u_feat AS (
  SELECT DISTINCT r, sentiment, term FROM (SELECT r, sentiment, unnest(m) AS term FROM u_marked)
  WHERE term IN (SELECT term FROM u_vocab)
), u_nc AS (SELECT sentiment, COUNT(*) AS n FROM u_marked GROUP BY sentiment
), u_d AS (SELECT sentiment, term, COUNT(*) AS d FROM u_feat GROUP BY sentiment, term
)"""
FIT_UNIGRAM_CLASSIFIER = _with(CORPUS, CLEAN, TOKENS, LABELLED, UNIGRAM) + """SELECT n.sentiment, v.term,
  ln((n.n + 0.5) / ((SELECT SUM(n) FROM u_nc) + 0.5 * (SELECT COUNT(*) FROM u_nc))) AS log_prior,
  ln((COALESCE(d.d, 0) + 0.5) / (n.n + 1.0)) AS log_p,
  ln(1 - (COALESCE(d.d, 0) + 0.5) / (n.n + 1.0)) AS log_absent
FROM u_nc n CROSS JOIN u_vocab v LEFT JOIN u_d d ON d.sentiment = n.sentiment AND d.term = v.term"""

def oracle_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "clean_text": CLEAN_TEXT,
        "tokenize_posts": TOKENIZE_POSTS,
        "remove_stopwords": REMOVE_STOPWORDS,
        "build_vocabulary": BUILD_VOCABULARY,
        "token_counts": TOKEN_COUNTS,
        "term_counts": TERM_COUNTS,
        "presence_features": PRESENCE_FEATURES,
        "raw_word_counts": RAW_WORD_COUNTS,
        "hydrate_labelled_corpus": HYDRATE_LABELLED_CORPUS,
        "label_distribution": LABEL_DISTRIBUTION,
        "keyword_label_distribution": KEYWORD_LABEL_DISTRIBUTION,
        "to_corpus": TO_CORPUS,
        "filter_reposts": FILTER_REPOSTS,
        "filter_level": FILTER_LEVEL,
        "attach_hosted_scores": ATTACH_HOSTED_SCORES,
        "constant_baseline": CONSTANT_BASELINE,
        "fit_multinomial_nb": FIT_MULTINOMIAL_NB,
        "predict_sentiment": PREDICT_SENTIMENT,
        "infer_topics": INFER_TOPICS,
        "top_terms": TOP_TERMS,
        "topic_prevalence": TOPIC_PREVALENCE,
        "sentiment_by_topic": SENTIMENT_BY_TOPIC,
        "topic_sentiment_trend": TOPIC_SENTIMENT_TREND,
        "keyword_topic_map": KEYWORD_TOPIC_MAP,
        "label_by_sign": LABEL_BY_SIGN,
        "filter_labelled": FILTER_LABELLED,
        "score_profile": SCORE_PROFILE,
        "filter_follow": FILTER_FOLLOW,
        "filter_track": FILTER_TRACK,
        "filter_locations": FILTER_LOCATIONS,
        "filter_timeline": FILTER_TIMELINE,
        "filter_replies": FILTER_REPLIES,
        "bounded_vocabulary": BOUNDED_VOCABULARY,
        "tfidf_features": TFIDF_FEATURES,
        "prune_tokens": PRUNE_TOKENS,
        "corpus_summary": CORPUS_SUMMARY,
        "mark_negation": MARK_NEGATION,
        "sentiment_topic_report": SENTIMENT_TOPIC_REPORT,
        "topic_opinion": TOPIC_OPINION,
        "label_topics": LABEL_TOPICS,
        "topic_overlap": TOPIC_OVERLAP,
        "topic_distances": TOPIC_DISTANCES,
        "term_relevance": TERM_RELEVANCE,
        "keyword_sentiment_share": KEYWORD_SENTIMENT_SHARE,
        "distribution_drift": DISTRIBUTION_DRIFT,
        "filter_language": FILTER_LANGUAGE,
        "fit_bernoulli_nb": FIT_BERNOULLI_NB,
        "topic_term_graph": TOPIC_TERM_GRAPH,
        "scale_topic_metrics": SCALE_TOPIC_METRICS,
        "route_messages": ROUTE_MESSAGES,
        "parse_posts": PARSE_POSTS,
        "rolling_sentiment_share": ROLLING_SENTIMENT_SHARE,
        "rolling_polarity": ROLLING_POLARITY,
        "rolling_topic_share": ROLLING_TOPIC_SHARE,
        "rolling_sentiment_by_topic": ROLLING_SENTIMENT_BY_TOPIC,
        "rolling_topic_polarity": ROLLING_TOPIC_POLARITY,
        "metric_shifts": METRIC_SHIFTS,
        "metric_series": METRIC_SERIES,
        "recent_posts": RECENT_POSTS,
        "window_snapshot": WINDOW_SNAPSHOT,
        "archive_feed_posts": PARSE_POSTS,
        "arrival_rate": ARRIVAL_RATE,
        "stream_word_counts": STREAM_WORD_COUNTS,
        "replay_archive_stream": REPLAY_ARCHIVE_STREAM,
        "valence_scores": VALENCE_SCORES,
        "label_by_threshold": LABEL_BY_THRESHOLD,
        "classifier_accuracy": CLASSIFIER_ACCURACY,
        "class_metrics": CLASS_METRICS,
        "gold_vs_predicted": GOLD_VS_PREDICTED,
        "threshold_sweep": THRESHOLD_SWEEP,
        "save_load_model_bundle": FIT_MULTINOMIAL_NB,
        "polarity_subjectivity": POLARITY_SUBJECTIVITY,
        "fit_unigram_classifier": FIT_UNIGRAM_CLASSIFIER,
    }
