"""Reference SQL for the caption jobs, in DuckDB's dialect.

Each constant states, over the tables registered as views under their own names, what
one job returns. The tests run both and compare the rows; the constants are written for
clarity, not speed.
"""

CAPTION_TEXT_VOLUME = """
SELECT count(text) AS lines, coalesce(sum(length(text)), 0)::BIGINT AS chars, max(length(text))::INT AS longest
FROM caption_lines
"""

SPEAKER_TEXT_VOLUME = """
SELECT speaker_id, count(*) AS lines, coalesce(sum(length(text)), 0)::BIGINT AS chars, max(length(text))::INT AS longest
FROM caption_lines GROUP BY speaker_id
"""

EPISODE_DURATION_TOTALS = """
SELECT episode_id, count(*) AS n, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM caption_lines GROUP BY episode_id
"""

CAPTION_COUNTS_BY_MODE = """
SELECT 'global' AS mode, NULL::VARCHAR AS key, count(*) AS count FROM caption_lines
UNION ALL
SELECT 'per_key', speaker_id::VARCHAR, count(*) FROM caption_lines GROUP BY speaker_id
UNION ALL
SELECT 'per_element', text, count(*) FROM caption_lines GROUP BY text
"""

DISTINCT_CAPTIONS = """
SELECT DISTINCT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at, received_at, duration_ms, lang
FROM caption_lines
"""

ALL_CAPTIONS = """
SELECT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at, received_at, duration_ms, lang
FROM caption_lines
"""

EPISODE_TEXTS = """
SELECT episode_id, count(*) AS n, list(text ORDER BY line_no, line_id) AS texts
FROM caption_lines GROUP BY episode_id
"""

SPEAKER_BATCHES = """
WITH numbered AS (
  SELECT speaker_id, line_id,
         (row_number() OVER (PARTITION BY speaker_id ORDER BY line_id) - 1) // 100 AS batch
  FROM caption_lines)
SELECT speaker_id, batch::BIGINT AS batch, count(*)::INT AS size, list(line_id ORDER BY line_id) AS line_ids
FROM numbered GROUP BY speaker_id, batch
"""

SPEAKER_LATEST_LINE = """
SELECT speaker_id, line_id, spoken_at, text FROM caption_lines
WHERE speaker_id IS NOT NULL AND spoken_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY speaker_id ORDER BY spoken_at DESC, line_id DESC) = 1
"""

EPISODE_MAX_DURATION = """
SELECT episode_id, max(duration_ms) AS max_duration_ms FROM caption_lines GROUP BY episode_id
"""

SPEAKER_MEAN_DURATION = """
SELECT speaker_id, avg(duration_ms)::DOUBLE AS mean_ms FROM caption_lines GROUP BY speaker_id
"""

EPISODE_FIRST_AND_SHORTEST = """
SELECT episode_id, min(spoken_at) AS first_spoken_at, min(duration_ms) AS min_duration_ms
FROM caption_lines GROUP BY episode_id
"""

SHOW_TOTAL_DURATION = """
SELECT e.show_id, coalesce(sum(c.duration_ms), 0)::BIGINT AS total_ms
FROM caption_lines c JOIN episodes e USING (episode_id) GROUP BY e.show_id
"""

EPISODE_TOP3_DURATION = """
SELECT episode_id, rank::INT AS rank, line_id, duration_ms FROM (
  SELECT episode_id, line_id, duration_ms,
         row_number() OVER (PARTITION BY episode_id ORDER BY duration_ms DESC, line_id DESC) AS rank
  FROM caption_lines WHERE duration_ms IS NOT NULL)
WHERE rank <= 3
"""

TOP10_DURATION = """
SELECT episode_id, (row_number() OVER (ORDER BY duration_ms DESC, line_id DESC))::INT AS rank, line_id, duration_ms
FROM caption_lines WHERE duration_ms IS NOT NULL ORDER BY duration_ms DESC, line_id DESC LIMIT 10
"""

TOTAL_DURATION = """
SELECT coalesce(sum(duration_ms), 0)::BIGINT AS total_ms FROM caption_lines
"""

MAX_DURATION = """
SELECT max(duration_ms) AS max_duration_ms FROM caption_lines
"""

SPEAKER_KEYS = """
SELECT speaker_id AS key FROM caption_lines
"""

TOP20_WORDS = """
WITH words AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM caption_lines),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""

EPISODE_TOP5_WORDS = """
WITH words AS (
  SELECT episode_id, lower(unnest(regexp_extract_all(text, '[A-Za-z'']+'))) AS word FROM caption_lines),
counts AS (SELECT episode_id, word, count(*) AS count FROM words GROUP BY episode_id, word)
SELECT episode_id, rank::INT AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY count DESC, word) AS rank FROM counts)
WHERE rank <= 5
"""

SHOW_TOP10_WORDS = """
WITH words AS (
  SELECT e.show_id, lower(unnest(regexp_extract_all(c.text, '[A-Za-z'']+'))) AS word
  FROM caption_lines c JOIN episodes e USING (episode_id)),
counts AS (SELECT show_id, word, count(*) AS count FROM words GROUP BY show_id, word)
SELECT show_id, rank::INT AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY count DESC, word) AS rank FROM counts)
WHERE rank <= 10
"""

FIRST_TOKEN_COUNTS = """
SELECT split_part(text, ' ', 1) AS key, count(*) AS count
FROM caption_lines WHERE text IS NOT NULL GROUP BY key
"""

SPEAKER_WORD_COUNTS = """
WITH lines AS (SELECT DISTINCT line_id, speaker_id, text FROM caption_lines),
words AS (SELECT speaker_id, unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM lines)
SELECT speaker_id, word, count(*) AS count FROM words GROUP BY speaker_id, word
"""

EPISODE_LINES_AND_FILES = """
WITH c AS (SELECT episode_id, list(line_id ORDER BY line_id) AS line_ids FROM caption_lines GROUP BY episode_id),
f AS (SELECT episode_id, list(path ORDER BY path) AS paths FROM script_files GROUP BY episode_id)
SELECT coalesce(c.episode_id, f.episode_id) AS episode_id,
       coalesce(c.line_ids, []::BIGINT[]) AS line_ids, coalesce(f.paths, []::VARCHAR[]) AS paths
FROM c FULL OUTER JOIN f ON c.episode_id = f.episode_id
"""

SPEAKER_LABEL_GROUPS = """
SELECT line_id,
       [regexp_extract(text, '^([A-Z]+): (.*)', 0), regexp_extract(text, '^([A-Z]+): (.*)', 1),
        regexp_extract(text, '^([A-Z]+): (.*)', 2)] AS groups
FROM caption_lines WHERE regexp_matches(text, '^([A-Z]+): (.*)')
"""

SPEAKER_LABEL_PAIRS = """
SELECT line_id, regexp_extract(text, '^([A-Z]+): (.*)', 1) AS key, regexp_extract(text, '^([A-Z]+): (.*)', 2) AS value
FROM caption_lines WHERE regexp_matches(text, '^([A-Z]+): (.*)')
"""

FIRST_NUMBER_TOKEN = """
SELECT line_id, regexp_extract(text, '[0-9]+[a-z]*') AS match
FROM caption_lines WHERE regexp_matches(text, '[0-9]+[a-z]*')
"""

CAPITALISED_WORDS = """
SELECT line_id, coalesce(regexp_extract_all(text, '[A-Z][a-z]+'), []::VARCHAR[]) AS matches FROM caption_lines
"""

PAIR_AND_WORD_TEXT = """
SELECT line_id,
       coalesce(speaker_id::VARCHAR, 'null') || ',' || coalesce(duration_ms::VARCHAR, 'null') AS pair_text,
       replace(text, ' ', '|') AS words_text
FROM caption_lines
"""

TRIMMED_CAPTIONS = """
SELECT line_id, trim(text, ' ' || chr(9) || chr(13) || '-.') AS trimmed FROM caption_lines
"""

DURATION_VALUES = """
SELECT duration_ms AS value FROM caption_lines
"""

COMMA_PIECES = """
WITH p AS (SELECT line_id, string_split(text, ', ') AS pieces FROM caption_lines WHERE text IS NOT NULL)
SELECT line_id, i::INT AS position, pieces[i] AS piece
FROM (SELECT line_id, pieces, unnest(range(1, len(pieces) + 1)) AS i FROM p)
"""

LEAD_NAME_LINES = """
SELECT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at, received_at, duration_ms, lang
FROM caption_lines WHERE contains(lower(text), 'jockkyndskok') OR contains(lower(text), 'grimnund')
"""

LONG_CAPTIONS = """
SELECT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at, received_at, duration_ms, lang
FROM caption_lines WHERE duration_ms > 4000
"""

LEAD_TERM_LINES = """
SELECT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at, received_at, duration_ms, lang
FROM caption_lines WHERE contains(lower(text), (SELECT term FROM watch_terms WHERE list_name = 'lead'))
"""

SHOW_101_LINES = """
SELECT c.line_id, c.episode_id, c.line_no, c.speaker_id, c.text, c.cue, c.spoken_at, c.received_at,
       c.duration_ms, c.lang
FROM caption_lines c JOIN characters ch ON c.speaker_id = ch.character_id WHERE ch.show_id = 101
"""

DURATION_SHARES = """
WITH m AS (SELECT max(duration_ms) AS mx FROM caption_lines)
SELECT line_id, duration_ms, mx AS max_duration_ms,
       CASE WHEN mx IS NULL OR mx = 0 THEN NULL ELSE duration_ms::DOUBLE / mx END AS share
FROM caption_lines, m
"""

CAST_TERMS_PER_LINE = """
WITH t AS (SELECT list(DISTINCT term ORDER BY term) AS terms FROM watch_terms WHERE list_name = 'cast')
SELECT line_id,
       CASE WHEN text IS NULL THEN []::VARCHAR[]
            ELSE list_filter(t.terms, lambda x: contains(lower(text), x)) END AS terms
FROM caption_lines, t
"""

CAPTION_NAMES = """
SELECT c.line_id, c.speaker_id, coalesce(ch.caption_name, 'UNKNOWN') AS caption_name
FROM caption_lines c LEFT JOIN characters ch ON c.speaker_id = ch.character_id
"""

LINE_CAST_PAIRS = """
WITH t AS (SELECT DISTINCT term FROM watch_terms WHERE list_name = 'cast')
SELECT c.line_id, t.term FROM caption_lines c JOIN t ON contains(lower(c.text), t.term)
"""

# DuckDB's lower() has no final-sigma rule: a capital sigma ending a word after a letter
# is first written as the final form, as full Unicode lower-casing does.
LEXICON_TAGGED_WORDS = """
WITH w AS (SELECT line_id, regexp_extract_all(text, '[\\p{L}'']+') AS ws FROM caption_lines WHERE text IS NOT NULL),
e AS (SELECT line_id, i, lower(regexp_replace(ws[i], '(\\p{L})Σ$', '\\1ς')) AS word
      FROM (SELECT line_id, ws, unnest(range(1, len(ws) + 1)) AS i FROM w))
SELECT e.line_id, e.i::INT AS position, e.word, l.tag FROM e JOIN lexicon l ON e.word = l.word
"""

LANGUAGE_BUCKETS = """
SELECT line_id, lang, CASE lang WHEN 'en' THEN 0 WHEN 'es' THEN 1 WHEN 'fr' THEN 2 WHEN 'de' THEN 3 END AS bucket
FROM caption_lines
"""

WINDOWED_LINES = """
SELECT line_id, spoken_at,
       TIMESTAMPTZ 'epoch' + to_microseconds(epoch_us(spoken_at) - epoch_us(spoken_at) % 30000000) AS window_start,
       TIMESTAMPTZ 'epoch' + to_microseconds(epoch_us(spoken_at) - epoch_us(spoken_at) % 30000000 + 30000000) AS window_end
FROM caption_lines WHERE spoken_at IS NOT NULL
"""

SPEAKER_LINE_COUNTS = """
SELECT speaker_id, count(*) AS lines FROM caption_lines GROUP BY speaker_id
"""

LINE_WINDOW_REPORTS = """
WITH w AS (
  SELECT line_id, text, spoken_at, epoch_us(spoken_at) AS event_micros,
         epoch_us(spoken_at) - epoch_us(spoken_at) % 30000000 AS s
  FROM caption_lines WHERE spoken_at IS NOT NULL),
f AS (
  SELECT line_id, text, event_micros,
         strftime(spoken_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS event_text,
         TIMESTAMPTZ 'epoch' + to_microseconds(s) AS window_start,
         TIMESTAMPTZ 'epoch' + to_microseconds(s + 30000000) AS window_end,
         TIMESTAMPTZ 'epoch' + to_microseconds(s + 29999999) AS window_max
  FROM w)
SELECT line_id, event_micros, event_text, window_start, window_end, window_max,
       concat_ws(chr(10), coalesce(text, ''), event_micros::VARCHAR, event_text,
                 strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                 strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'),
                 strftime(window_max AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) AS report
FROM f
"""

WINDOW_WORD_COUNTS = """
WITH lines AS (SELECT DISTINCT line_id, spoken_at, text FROM caption_lines
               WHERE spoken_at IS NOT NULL AND text IS NOT NULL),
words AS (SELECT epoch_us(spoken_at) - epoch_us(spoken_at) % 30000000 AS s,
                 unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM lines)
SELECT TIMESTAMPTZ 'epoch' + to_microseconds(s) AS window_start,
       TIMESTAMPTZ 'epoch' + to_microseconds(s + 30000000) AS window_end, word, count(*) AS count
FROM words GROUP BY s, word
"""

WINDOW_LINE_COUNTS = """
SELECT TIMESTAMPTZ 'epoch' + to_microseconds(s) AS window_start,
       TIMESTAMPTZ 'epoch' + to_microseconds(s + 30000000) AS window_end, count(*) AS lines
FROM (SELECT epoch_us(spoken_at) - epoch_us(spoken_at) % 30000000 AS s FROM caption_lines WHERE spoken_at IS NOT NULL)
GROUP BY s
"""

CUE_EVENT_TIMES = """
SELECT c.line_id, c.cue,
       e.aired_at + to_milliseconds(
         (substr(c.cue, 1, 2)::BIGINT * 3600000 + substr(c.cue, 4, 2)::BIGINT * 60000
          + substr(c.cue, 7, 2)::BIGINT * 1000 + substr(c.cue, 10, 3)::BIGINT)) AS event_time
FROM caption_lines c JOIN episodes e USING (episode_id)
WHERE regexp_full_match(c.cue, '[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}')
"""

DISTINCT_LINES_STREAMED = DISTINCT_CAPTIONS

LEAD_LINES_STREAMED = """
SELECT line_id, episode_id, spoken_at, text FROM caption_lines
WHERE contains(lower(text), 'jockkyndskok') OR contains(lower(text), 'grimnund')
"""

LEAD_LINE_WORD_COUNTS = """
WITH lines AS (SELECT DISTINCT line_id, text FROM caption_lines
               WHERE contains(lower(text), 'jockkyndskok') OR contains(lower(text), 'grimnund')),
words AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM lines)
SELECT word, count(*) AS count FROM words GROUP BY word
"""

WINDOW_CAST_MENTIONS = """
WITH lines AS (SELECT DISTINCT line_id, spoken_at, text FROM caption_lines
               WHERE text IS NOT NULL AND spoken_at IS NOT NULL),
t AS (SELECT DISTINCT term FROM watch_terms WHERE list_name = 'cast'),
m AS (SELECT epoch_us(l.spoken_at) - epoch_us(l.spoken_at) % 30000000 AS s, t.term
      FROM lines l JOIN t ON contains(lower(l.text), t.term))
SELECT TIMESTAMPTZ 'epoch' + to_microseconds(s) AS window_start,
       TIMESTAMPTZ 'epoch' + to_microseconds(s + 30000000) AS window_end, term, count(*) AS lines
FROM m GROUP BY s, term
"""

CLEAN_CAPTIONS = """
WITH lines AS (SELECT DISTINCT line_id, episode_id, line_no, speaker_id, text, cue, spoken_at FROM caption_lines),
timed AS (SELECT l.*, s.title AS show_title, c.name AS speaker_name,
       coalesce(l.spoken_at, CASE WHEN regexp_full_match(l.cue, '[0-9]{2}:[0-5][0-9]:[0-5][0-9],[0-9]{3}') THEN
         e.aired_at + to_milliseconds(
           TRY_CAST(substr(l.cue, 1, 2) AS BIGINT) * 3600000 + TRY_CAST(substr(l.cue, 4, 2) AS BIGINT) * 60000
           + TRY_CAST(substr(l.cue, 7, 2) AS BIGINT) * 1000 + TRY_CAST(substr(l.cue, 10, 3) AS BIGINT)) END) AS event_time
  FROM lines l LEFT JOIN episodes e USING (episode_id) LEFT JOIN shows s ON s.show_id = e.show_id
  LEFT JOIN characters c ON c.character_id = l.speaker_id)
SELECT line_id, episode_id, line_no, show_title, speaker_name, event_time,
       CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, text
FROM timed WHERE text IS NOT NULL AND event_time IS NOT NULL
"""

SPEAKER_MENTIONS = """
SELECT l.speaker_id, c.character_id AS mentioned_id, count(DISTINCT l.line_id) AS lines
FROM caption_lines l JOIN episodes e USING (episode_id) JOIN characters c ON c.show_id = e.show_id
WHERE contains(lower(l.text), lower(c.caption_name)) AND l.speaker_id <> c.character_id
GROUP BY ALL
"""

SCRIPT_MATCH = """
WITH said AS (SELECT DISTINCT line_id, episode_id,
         lower(array_to_string(regexp_extract_all(text, '[A-Za-z'']+'), ' ')) AS said FROM caption_lines),
raw AS (SELECT episode_id, unnest(string_split(decode(content), chr(10))) AS line FROM aired_scripts),
written AS (SELECT DISTINCT episode_id, lower(array_to_string(regexp_extract_all(line, '[A-Za-z'']+'), ' ')) AS said FROM raw)
SELECT s.episode_id, count(*) AS lines, count(w.said) AS matched, count(w.said) / count(*) AS share
FROM said s LEFT JOIN written w ON w.episode_id = s.episode_id AND w.said = s.said
WHERE s.said <> '' AND s.episode_id IN (SELECT episode_id FROM aired_scripts)
GROUP BY s.episode_id
"""

SPEAKER_TURNS = """
WITH lines AS (SELECT DISTINCT line_id, episode_id, line_no, speaker_id, text, duration_ms FROM caption_lines),
placed AS (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY line_no, line_id)
                   - row_number() OVER (PARTITION BY episode_id, speaker_id ORDER BY line_no, line_id) AS island
           FROM lines),
turns AS (SELECT episode_id, speaker_id, island, min((line_no, line_id)) AS head, min(line_no) AS first_line_no,
                 max(line_no) AS last_line_no, count(*) AS lines,
                 sum(len(regexp_extract_all(coalesce(text, ''), '[A-Za-z'']+')))::BIGINT AS words,
                 sum(coalesce(duration_ms, 0))::BIGINT AS on_screen_ms
          FROM placed WHERE speaker_id IS NOT NULL GROUP BY episode_id, speaker_id, island)
SELECT episode_id, row_number() OVER (PARTITION BY episode_id ORDER BY head) AS turn_no, speaker_id,
       first_line_no, last_line_no, lines, words, on_screen_ms
FROM turns
"""

DISTINCT_REPLAYS = "SELECT DISTINCT * FROM caption_replays"

CAPTION_DELAYS = """
WITH lines AS (SELECT DISTINCT line_id, episode_id, CAST(spoken_at AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(floor((epoch_us(received_at) - epoch_us(spoken_at)) / 1000) AS BIGINT) AS ms
       FROM caption_lines WHERE spoken_at IS NOT NULL)
SELECT show_id, day, count(*) AS lines, quantile_disc(ms, 0.5) AS median_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM lines LEFT JOIN episodes USING (episode_id) GROUP BY show_id, day
"""

WORDS_OF_THE_WEEK = """
WITH lines AS (SELECT DISTINCT line_id, CAST(date_trunc('week', spoken_at AT TIME ZONE 'UTC') AS DATE) AS week, text
               FROM caption_lines WHERE text IS NOT NULL AND spoken_at IS NOT NULL),
used AS (SELECT DISTINCT line_id, week, lower(unnest(regexp_extract_all(text, '[A-Za-z'']+'))) AS word FROM lines),
a AS (SELECT week, word, count(*) AS a FROM used GROUP BY ALL),
c AS (SELECT week, count(*) AS c FROM lines GROUP BY week),
t AS (SELECT a.week, a.word, a.a, c.c, coalesce((SELECT sum(x.c) FROM c x WHERE x.week < a.week), 0)::BIGINT AS d,
             coalesce(sum(a.a) OVER (PARTITION BY a.word ORDER BY a.week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS b
      FROM a JOIN c USING (week)),
s AS (SELECT *, (a + b) / (c + d) AS e FROM t WHERE d > 0 AND a / c > b / d),
r AS (SELECT *, 2 * (a * ln(a / (c * e)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * e)) END) AS score FROM s)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY round(score, 9) DESC, word) AS rank, word, a AS lines, b AS lines_before, score
FROM r QUALIFY rank <= 20
"""
