"""Reference SQL for DuckDB that states what the jobs in ``runs`` return.

Each constant is a query over the landed tables registered as views under their
own names.  They are written independently of the Spark code (for example the
lenient UTF-8 decoding here keeps well-formed byte sequences with a regular
expression over the hex digits of the body) so that comparing the two catches
errors in either.
"""

from __future__ import annotations

from moodflow.functions.lexicon import DEFAULT_NEGATIVE, DEFAULT_POSITIVE

SUBJECT = "'reviews.plushtalk'"

# White space as Python's str.isspace() defines it.
_WS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# One well-formed UTF-8 sequence, spelled over upper-case hex digit pairs.
_CONT = "[89AB][0-9A-F]"
_UTF8_SEQ = "|".join(
    [
        "[0-7][0-9A-F]",
        f"C[2-9A-F]{_CONT}",
        f"D[0-9A-F]{_CONT}",
        f"E0[AB][0-9A-F]{_CONT}",
        f"E[1-9A-CEF]{_CONT}{_CONT}",
        f"ED[89][0-9A-F]{_CONT}",
        f"F0[9AB][0-9A-F]{_CONT}{_CONT}",
        f"F[1-3]{_CONT}{_CONT}{_CONT}",
        f"F48[0-9A-F]{_CONT}{_CONT}",
    ]
)


def _lenient(v: str) -> str:
    kept = f"regexp_replace(hex({v}), '({_UTF8_SEQ})|[0-9A-F]{{2}}', '\\1', 'g')"
    return f"decode(unhex({kept}))"


def _well_formed(v: str) -> str:
    return f"regexp_full_match(hex({v}), '(?:{_UTF8_SEQ})*')"


def _clean(x: str) -> str:
    tags = f"regexp_replace(coalesce({x}, ''), '<[^>\\n]*>', ' ', 'g')"
    return f"trim(regexp_replace({tags}, '{_WS}+', ' ', 'g'))"


def _count(t: str, term: str) -> str:
    return f"((strlen({t}) - strlen(replace({t}, '{term}', ''))) // {len(term.encode('utf-8'))})"


def _side(t: str, terms: tuple[str, ...]) -> str:
    return "(" + " + ".join(_count(t, w) for w in terms) + ")"


def _label_of(pos: str, neg: str) -> str:
    return f"CASE WHEN {pos} > {neg} THEN 'POSITIVE' WHEN {neg} > {pos} THEN 'NEGATIVE' ELSE 'NEUTRAL' END"


def _label(x: str) -> str:
    t = f"lower({_clean(x)})"
    return _label_of(_side(t, DEFAULT_POSITIVE), _side(t, DEFAULT_NEGATIVE))


def _utc_day(ts: str) -> str:
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def _utc_hour(ts: str) -> str:
    return f"to_timestamp((epoch_us({ts}) // 3600000000) * 3600)"


POST_CLEAN_TEXT = f"SELECT post_id, text, {_clean('text')} AS clean FROM feed_posts"

POST_TERM_COUNTS = f"""
SELECT post_id, {_side('t', DEFAULT_POSITIVE)}::BIGINT AS pos, {_side('t', DEFAULT_NEGATIVE)}::BIGINT AS neg
FROM (SELECT post_id, lower({_clean('text')}) AS t FROM feed_posts)
"""

POST_LABELS = f"SELECT post_id, {_label('text')} AS sentiment FROM feed_posts"

POST_SCORES = f"SELECT post_id, text, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score FROM feed_posts"

POST_SQL_FUNCTION_RESULTS = f"""
SELECT post_id, {_clean('text')} AS clean, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score
FROM feed_posts
"""

POST_MESSAGES = f"SELECT post_id, {SUBJECT} AS subject, coalesce(encode(text), ''::BLOB) AS value FROM feed_posts"

POST_MESSAGES_BY_FEED = """
SELECT post_id,
       CASE feed WHEN 'forum' THEN 'reviews.' || channel
                 WHEN 'page' THEN 'reviews.page.' || channel
                 WHEN 'microblog' THEN 'reviews.microblog' END AS subject,
       coalesce(encode(text), ''::BLOB) AS value
FROM feed_posts
"""

_NEWEST = "ORDER BY created_at DESC, post_id DESC, ingested_at DESC LIMIT 10"

NEWEST_CHANNEL_POSTS = f"""
SELECT post_id, channel, created_at, text FROM feed_posts
WHERE feed = 'forum' AND channel IN ('plushtalk') {_NEWEST}
"""

KEYWORD_SEARCH_POSTS = f"""
SELECT post_id, lang, created_at, text FROM feed_posts
WHERE feed = 'microblog' AND lang = 'en' AND NOT coalesce(is_repost, false)
  AND coalesce(contains(lower(text), 'plush'), false) {_NEWEST}
"""

NEWEST_PAGE_POSTS = f"""
SELECT post_id, channel, created_at, coalesce(text, '') AS text FROM feed_posts
WHERE feed = 'page' AND channel = 'softtoyshop' {_NEWEST}
"""

MERGED_SELECTIONS = f"""
SELECT 'forum' AS feed, post_id, created_at, text FROM ({NEWEST_CHANNEL_POSTS})
UNION ALL SELECT 'microblog', post_id, created_at, text FROM ({KEYWORD_SEARCH_POSTS})
UNION ALL SELECT 'page', post_id, created_at, text FROM ({NEWEST_PAGE_POSTS})
"""

PUBLISHED_SELECTIONS = f"""
SELECT post_id, feed, {SUBJECT} AS subject, coalesce(encode(text), ''::BLOB) AS value FROM ({MERGED_SELECTIONS})
"""

SCORED_SELECTIONS = f"""
SELECT post_id, coalesce(text, '') AS text, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score
FROM ({MERGED_SELECTIONS})
"""

CURRENT_POST_VERSIONS = """
SELECT post_id, feed, channel, author, created_at, ingested_at, lang, is_repost, title, text
FROM (SELECT DISTINCT * FROM feed_posts)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
"""

CURRENT_POST_SCORES = f"""
SELECT post_id, feed, channel, created_at, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score
FROM ({CURRENT_POST_VERSIONS})
"""

DAILY_CHANNEL_LABEL_COUNTS = f"""
SELECT feed, channel, {_utc_day('created_at')} AS day, sentiment, count(*)::BIGINT AS n_posts
FROM ({CURRENT_POST_SCORES}) GROUP BY ALL
"""

_TERM_ROWS = ", ".join(
    [f"('{w}', 'positive', {i})" for i, w in enumerate(DEFAULT_POSITIVE)]
    + [f"('{w}', 'negative', {i + len(DEFAULT_POSITIVE)})" for i, w in enumerate(DEFAULT_NEGATIVE)]
)

DEFAULT_TERM_HITS = f"""
WITH terms(term, polarity, k) AS (VALUES {_TERM_ROWS}),
     docs AS (SELECT lower({_clean('text')}) AS t FROM ({CURRENT_POST_VERSIONS}) WHERE text IS NOT NULL),
     hits AS (SELECT term, polarity, (strlen(t) - strlen(replace(t, term, ''))) // strlen(term) AS h
              FROM terms, docs)
SELECT term, polarity, coalesce(sum((h > 0)::INT), 0)::BIGINT AS n_posts, coalesce(sum(h), 0)::BIGINT AS n_hits
FROM terms LEFT JOIN hits USING (term, polarity) GROUP BY term, polarity
"""

MOST_NEGATIVE_FORUM_CHANNELS = f"""
WITH per AS (
  SELECT channel, count(*)::BIGINT AS n_posts, count(*) FILTER (sentiment = 'NEGATIVE')::BIGINT AS n_negative
  FROM ({CURRENT_POST_SCORES}) WHERE feed = 'forum' AND channel IS NOT NULL GROUP BY channel
  HAVING count(*) >= 50)
SELECT CAST(row_number() OVER (ORDER BY n_negative / n_posts DESC, n_posts DESC, channel) AS INTEGER) AS rank,
       channel, n_posts, n_negative, n_negative / n_posts AS neg_share
FROM per ORDER BY rank LIMIT 10
"""

DAILY_SOURCE_LABEL_COUNTS = f"""
SELECT source, {_utc_day('created_at')} AS day, {_label('x')} AS label, count(*)::BIGINT AS n_texts
FROM (SELECT source, created_at, unnest(texts) AS x FROM text_batches WHERE len(texts) > 0)
GROUP BY ALL
"""

BATCH_PREDICTIONS = f"""
SELECT batch_id,
       list_transform(coalesce(texts, []::VARCHAR[]),
                      lambda x: {{'label': {_label('x')}, 'score': 0.0::DOUBLE}}) AS predictions
FROM text_batches
"""

_TERM_TABLE = f"""
SELECT lexicon,
       CASE lower(regexp_replace(polarity, '^{_WS}+|{_WS}+$', '', 'g'))
         WHEN 'positive' THEN 'positive' WHEN 'pos' THEN 'positive'
         WHEN 'negative' THEN 'negative' WHEN 'neg' THEN 'negative' END AS polarity,
       lower(regexp_replace(term, '^{_WS}+|{_WS}+$', '', 'g')) AS term
FROM lexicon_terms
"""

LEXICON_WORD_LISTS = f"""
SELECT lexicon, polarity, term, count(*)::BIGINT AS n_entries FROM ({_TERM_TABLE})
WHERE polarity IS NOT NULL AND term IS NOT NULL AND term <> '' GROUP BY ALL
"""

CARE_LEXICON_LABELS = f"""
WITH terms AS (SELECT DISTINCT polarity, term FROM ({LEXICON_WORD_LISTS}) WHERE lexicon = 'care_v2'),
     docs AS (SELECT row_number() OVER () AS r, post_id, lower({_clean('text')}) AS t FROM feed_posts),
     counts AS (
       SELECT r, post_id,
              coalesce(sum((strlen(t) - strlen(replace(t, term, ''))) // strlen(term))
                       FILTER (polarity = 'positive'), 0)::BIGINT AS pos,
              coalesce(sum((strlen(t) - strlen(replace(t, term, ''))) // strlen(term))
                       FILTER (polarity = 'negative'), 0)::BIGINT AS neg
       FROM docs, terms GROUP BY r, post_id)
SELECT post_id, pos, neg, {_label_of('pos', 'neg')} AS sentiment, 0.0::DOUBLE AS sentiment_score FROM counts
"""

SUBJECT_MESSAGES = f"SELECT seq, subject, published_at, value FROM message_log WHERE subject = {SUBJECT}"

LENIENT_PAYLOAD_TEXT = f"SELECT seq, subject, {_lenient('value')} AS text FROM message_log"

INVALID_PAYLOADS = f"""
SELECT seq, subject, published_at, CASE WHEN value IS NULL THEN 'null' ELSE 'invalid_utf8' END AS reason,
       octet_length(value)::BIGINT AS bytes
FROM message_log WHERE value IS NULL OR NOT {_well_formed('value')}
"""

VALIDATED_LOG = f"""
SELECT seq, subject, published_at, octet_length(value)::BIGINT AS bytes,
       CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT {_well_formed('value')} THEN 'invalid_utf8' ELSE 'ok' END AS status
FROM message_log
"""

SUBJECT_SCORES = f"""
SELECT seq, text, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score
FROM (SELECT seq, {_lenient('value')} AS text FROM message_log WHERE subject = {SUBJECT})
"""

SUBJECT_SCORES_ONCE = f"SELECT DISTINCT * FROM ({SUBJECT_SCORES})"

SUBJECT_SCORES_BY_ID = f"SELECT CAST(seq AS VARCHAR) AS id, text, sentiment, sentiment_score FROM ({SUBJECT_SCORES})"

HOURLY_SUBJECT_LABEL_COUNTS = f"""
SELECT subject, {_utc_hour('published_at')} AS window_start, {_label(_lenient('value'))} AS sentiment,
       count(*)::BIGINT AS n_messages
FROM (SELECT DISTINCT seq, subject, published_at, value FROM message_log) GROUP BY ALL
"""

NEGATIVE_SURGES = f"""
WITH told AS (SELECT seq, subject, published_at, ({_label(_lenient('value'))} = 'NEGATIVE')::INT AS negative
              FROM (SELECT DISTINCT seq, subject, published_at, value FROM message_log)),
     sums AS (SELECT *, count(*) OVER upto AS n, sum(negative) OVER upto AS neg,
                     count(*) OVER before AS n_before, coalesce(sum(negative) OVER before, 0) AS neg_before
              FROM told
              WINDOW upto AS (PARTITION BY subject ORDER BY published_at, seq ROWS UNBOUNDED PRECEDING),
                     before AS (PARTITION BY subject ORDER BY published_at
                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 72 HOURS PRECEDING)),
     windows AS (SELECT subject, seq, published_at, (n - n_before)::BIGINT AS n_messages, (neg - neg_before)::BIGINT AS n_negative
                 FROM sums),
     judged AS (SELECT *, n_negative >= 5 AND n_negative / n_messages >= 0.5 AS surges FROM windows)
SELECT subject, seq, published_at, n_messages, n_negative FROM judged
QUALIFY surges AND NOT coalesce(lag(surges) OVER (PARTITION BY subject ORDER BY published_at, seq), false)
"""

PAGE_POSTS_FLAT = """
SELECT response_id, page, CAST(i AS INTEGER) AS pos, data[i].id AS post_key, data[i].created_time AS created_time,
       coalesce(data[i].message, '') AS text
FROM (SELECT *, generate_subscripts(data, 1) AS i FROM page_responses)
"""

PAGE_POST_SCORES = f"""
SELECT response_id, pos, post_key, text, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score
FROM ({PAGE_POSTS_FLAT})
"""

PAGE_POST_MESSAGES = f"""
SELECT response_id, CAST(i AS INTEGER) AS pos, {SUBJECT} AS subject, coalesce(encode(data[i].message), ''::BLOB) AS value
FROM (SELECT *, generate_subscripts(data, 1) AS i FROM page_responses) WHERE i <= 10
"""

_STRIPPED = f"regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), '{_WS}+$', '')"

_READABLE = f"""
SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS ok
FROM (SELECT *, {_STRIPPED} AS s FROM review_lines)
"""

_ISO = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?$"

PARSED_REVIEW_LINES = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN json_type(s, '$.id') = 'VARCHAR' THEN s->>'$.id'
            WHEN json_type(s, '$.id') IN ('BIGINT', 'UBIGINT') THEN s->>'$.id' END AS id,
       CASE WHEN json_type(s, '$.timestamp') = 'VARCHAR' AND regexp_matches(s->>'$.timestamp', '{_ISO}')
            THEN TRY_CAST(regexp_extract(s->>'$.timestamp', '{_ISO}', 1) ||
                          coalesce(nullif(regexp_extract(s->>'$.timestamp', '{_ISO}', 3), ''), '+00:00')
                          AS TIMESTAMPTZ) END AS ts,
       CASE WHEN json_type(s, '$.text') = 'VARCHAR' THEN s->>'$.text' END AS text
FROM ({_READABLE}) WHERE ok
"""

QUARANTINED_REVIEW_LINES = f"""
SELECT line_id, file_name, line_no, line, CASE WHEN s = '' THEN 'empty' ELSE 'malformed' END AS reason
FROM ({_READABLE}) WHERE NOT ok
"""

REVIEW_LINE_SCORES = f"""
SELECT line_id, id, ts, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score FROM ({PARSED_REVIEW_LINES})
"""

SAMPLE_RECORDS = f"SELECT id, ts AS timestamp, text FROM ({PARSED_REVIEW_LINES})"

LABEL_CHANGES_AFTER_EDIT = f"""
WITH copies AS (
  SELECT DISTINCT post_id, ingested_at, feed, channel, {_label('text')} AS sentiment FROM feed_posts
), per_post AS (
  SELECT post_id,
         arg_max_null(feed, ingested_at) AS feed, arg_max_null(channel, ingested_at) AS channel,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
         arg_min_null(sentiment, ingested_at) AS first_sentiment, arg_max_null(sentiment, ingested_at) AS last_sentiment
  FROM copies GROUP BY post_id
)
SELECT * FROM per_post WHERE first_ingested_at < last_ingested_at AND first_sentiment <> last_sentiment
"""

SUBJECT_NEGATIVE_TREND = f"""
WITH daily AS (
  SELECT subject, {_utc_day('published_at')} AS day, count(*)::BIGINT AS n_messages,
         sum(CASE WHEN {_label(_lenient('value'))} = 'NEGATIVE' THEN 1 ELSE 0 END)::BIGINT AS n_negative
  FROM (SELECT DISTINCT seq, subject, published_at, value FROM message_log) GROUP BY ALL
)
SELECT subject, day, n_messages, n_negative, n_negative / n_messages AS neg_share,
       sum(n_negative) OVER w / sum(n_messages) OVER w AS neg_share_7d
FROM daily
WINDOW w AS (PARTITION BY subject ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LEXICON_COVERAGE_BY_LANG = f"""
WITH cur AS (
  SELECT t, CASE WHEN primary_tag IN ('', 'und') THEN NULL ELSE primary_tag END AS lang
  FROM (SELECT lower({_clean('text')}) AS t, regexp_extract(lower(trim(lang)), '^[^_-]*') AS primary_tag
        FROM ({CURRENT_POST_VERSIONS}))
)
SELECT lang, count(*)::BIGINT AS n_posts,
       sum(CASE WHEN t <> '' THEN 1 ELSE 0 END)::BIGINT AS n_with_text,
       sum(CASE WHEN t <> '' AND {_side('t', DEFAULT_POSITIVE)} + {_side('t', DEFAULT_NEGATIVE)} = 0 THEN 1 ELSE 0 END)::BIGINT AS n_no_hits,
       CASE WHEN n_with_text > 0 THEN n_no_hits / n_with_text END AS no_hit_share
FROM cur GROUP BY lang
"""

WEEKLY_CHANNEL_SENTIMENT_SHIFT = f"""
WITH weekly AS (
  SELECT channel, CAST(date_trunc('week', {_utc_day('created_at')}) AS DATE) AS week_start, count(*)::BIGINT AS n_posts,
         sum(CASE WHEN sentiment = 'NEGATIVE' THEN 1 ELSE 0 END)::BIGINT AS n_negative
  FROM ({CURRENT_POST_SCORES}) WHERE feed = 'forum' AND channel IS NOT NULL GROUP BY ALL
), shares AS (SELECT *, n_negative / n_posts AS neg_share FROM weekly)
SELECT s.channel, s.week_start, s.n_posts, s.n_negative, s.neg_share, p.neg_share AS prev_neg_share,
       s.neg_share - p.neg_share AS change
FROM shares s LEFT JOIN shares p ON p.channel = s.channel AND p.week_start = CAST(s.week_start - INTERVAL 7 DAY AS DATE)
"""

_HUMAN_LABELS = f"""
SELECT post_id, max(label) AS human FROM (
  SELECT post_id, label, count(*) AS n FROM (
    SELECT DISTINCT judgement_id, post_id, upper(regexp_replace(label, '^{_WS}+|{_WS}+$', '', 'g')) AS label FROM post_judgements)
  WHERE label IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL') GROUP BY post_id, label
  QUALIFY n = max(n) OVER (PARTITION BY post_id))
GROUP BY post_id HAVING count(*) = 1
"""

WORD_LIST_AGREEMENT = f"""
WITH human AS ({_HUMAN_LABELS}),
     docs AS (SELECT human, lower({_clean('text')}) AS t, post_id FROM ({CURRENT_POST_VERSIONS}) JOIN human USING (post_id)),
     words AS (SELECT lexicon, polarity, term FROM ({LEXICON_WORD_LISTS})
               UNION ALL SELECT NULL, polarity, term FROM (VALUES {_TERM_ROWS}) v(term, polarity, k)),
     lists AS (SELECT DISTINCT lexicon FROM words),
     hits AS (SELECT lexicon, post_id, human,
                     sum(CASE polarity WHEN 'positive' THEN 1 ELSE -1 END * ((strlen(t) - strlen(replace(t, term, ''))) // strlen(term))) AS d
              FROM docs, words GROUP BY ALL),
     labelled AS (SELECT lexicon, human, CASE sign(d) WHEN 1 THEN 'POSITIVE' WHEN -1 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS predicted FROM hits),
     counted AS (
       SELECT l.lexicon, label, count(*) FILTER (human = label) AS n_human, count(*) FILTER (predicted = label) AS n_predicted,
              count(*) FILTER (human = label AND predicted = label) AS n_correct,
              count(*) FILTER (human = predicted) AS n_right, count(human) AS n_all
       FROM lists l CROSS JOIN (VALUES ('POSITIVE'), ('NEGATIVE'), ('NEUTRAL')) v(label)
       LEFT JOIN labelled p ON p.lexicon IS NOT DISTINCT FROM l.lexicon GROUP BY ALL)
SELECT lexicon, label, n_human, n_predicted, n_correct, n_correct / nullif(n_predicted, 0) AS precision,
       n_correct / nullif(n_human, 0) AS recall, n_right / nullif(n_all, 0) AS accuracy
FROM counted
"""

SUGGESTED_TERMS = f"""
WITH found AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower({_clean('text')}), '\\p{{L}}+'))) AS word, human
  FROM ({CURRENT_POST_VERSIONS}) JOIN ({_HUMAN_LABELS}) USING (post_id) WHERE human <> 'NEUTRAL'),
counted AS (SELECT word, count(*) FILTER (human = 'POSITIVE') AS n_positive, count(*) FILTER (human = 'NEGATIVE') AS n_negative
            FROM found GROUP BY word HAVING count(*) >= 20)
SELECT word, CASE WHEN n_positive > n_negative THEN 'positive' ELSE 'negative' END AS polarity, n_positive, n_negative,
       greatest(n_positive, n_negative) / (n_positive + n_negative) AS share
FROM counted WHERE share >= 0.7 AND NOT EXISTS (SELECT 1 FROM (VALUES {_TERM_ROWS}) v(term, polarity, k) WHERE contains(word, term))
"""

_TOYS = "('bunny'), ('bear'), ('dragon'), ('octopus'), ('sloth'), ('fox'), ('pug'), ('owl'), ('lamb'), ('penguin')"

TOY_MENTIONS = f"""
WITH toys(toy) AS (VALUES {_TOYS}),
     sentences AS (SELECT post_id, unnest(string_split_regex(lower({_clean('text')}), '[.!?]')) AS s FROM ({CURRENT_POST_VERSIONS})),
     found AS (SELECT toy, post_id, {_side('s', DEFAULT_POSITIVE)} - {_side('s', DEFAULT_NEGATIVE)} AS d FROM toys, sentences
               WHERE contains(s, toy) AND regexp_matches(s, '(^|[^\\p{{L}}\\p{{Nd}}])' || toy || '($|[^\\p{{L}}\\p{{Nd}}])'))
SELECT toy, count(DISTINCT post_id) AS n_posts, count(post_id) AS n_mentions, count(*) FILTER (d > 0) AS n_positive,
       count(*) FILTER (d < 0) AS n_negative
FROM toys LEFT JOIN found USING (toy) GROUP BY toy
"""

FEED_POST_TABLE_ROWS = f"SELECT post_id, coalesce(text, '') AS text, {_label('text')} AS sentiment, 0.0::DOUBLE AS sentiment_score FROM feed_posts"

KEYWORD_MATCHES = f"""
SELECT term AS keyword, post_id FROM (SELECT DISTINCT term FROM ({LEXICON_WORD_LISTS})) t
JOIN ({CURRENT_POST_VERSIONS}) p ON contains(lower(text), term)
"""
