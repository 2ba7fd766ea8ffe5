"""Shared DuckDB SQL fragments. Table expressions are returned as parenthesized subqueries."""

WORD_PATTERN = r"'[\p{L}\p{N}]+'"
LINE_ORDER = "ORDER BY file_name, byte_offset"


def trim(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def words(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), {WORD_PATTERN})"


def chars(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[\p{{L}}\p{{N}}]')"


def char_ngrams(text: str) -> str:
    return f"""flatten([
        flatten([[substr(run, i, n) FOR n IN range(least(4, length(run) - i + 1), 0, -1)]
                 FOR i IN range(1, length(run) + 1)])
        FOR run IN regexp_extract_all(coalesce({text}, ''), {WORD_PATTERN})])"""


def with_pairs(tokens: str) -> str:
    return f"flatten([[a] || [a || b FOR b IN {tokens}[i + 1:]] FOR a, i IN {tokens}])"


def word_pairs(text: str) -> str:
    return with_pairs(words(text))


def numbered(lines_table: str) -> str:
    return f"(SELECT row_number() OVER ({LINE_ORDER}) AS id, line FROM {lines_table})"


def nonblank(lines_table: str) -> str:
    return f"(SELECT * REPLACE ({trim('line')} AS line) FROM {lines_table} WHERE {trim('line')} <> '')"


def example_lines(kind: str) -> str:
    return f"(FROM example_lines WHERE kind = '{kind}')"


KEYWORDS = "(SELECT keyword_id AS id, keyword, label FROM keywords)"

PARSED_KEYWORDS = f"""(
    SELECT id, if(len(f) > 1, f[1], '') AS keyword,
           if(regexp_full_match(coalesce(f[2], f[1]), '[0-9]+'),
              try_cast(coalesce(f[2], f[1]) AS INTEGER), NULL) AS label
    FROM (SELECT id, string_split({trim("line")}, chr(9)) AS f FROM {numbered("keyword_lines")}))"""

TITLES = """(
    SELECT file_name, byte_offset, f[1] AS keyword, f[2:] AS titles
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM title_lines)
    WHERE len(f) IN (10, 11))"""

FIRST_TITLES = f"""(
    SELECT keyword, array_to_string(titles, ' ') AS text FROM {TITLES}
    QUALIFY row_number() OVER (PARTITION BY keyword {LINE_ORDER}) = 1)"""


def tokenized(tokens: str, source_table: str = KEYWORDS) -> str:
    return f"(SELECT id, {tokens} AS tokens FROM {source_table})"


WORDS = tokenized(words("keyword"))
CHAR_NGRAMS = tokenized(char_ngrams("keyword"))
WORD_PAIRS = tokenized(word_pairs("keyword"))

LEXICON_WORDS = rf"""(
    WITH RECURSIVE stretches AS (
        SELECT id, unnest(parts) AS rest, generate_subscripts(parts, 1) AS part
        FROM (SELECT id, flatten([regexp_extract_all(run, '\p{{Han}}+|\P{{Han}}+')
                                  FOR run IN tokens]) AS parts FROM {WORDS})),
    walk AS (
        SELECT id, part, 0 AS step, NULL::VARCHAR AS token, rest FROM stretches
        UNION ALL
        SELECT id, part, step + 1, rest[:n], rest[n + 1:]
        FROM (SELECT id, part, step, rest,
                     if(regexp_matches(rest, '^\p{{Han}}'),
                        coalesce(max(length(word)), 1), length(rest)) AS n
              FROM walk LEFT JOIN lexicon ON word[1] = rest[1] AND starts_with(rest, word)
              WHERE rest <> '' GROUP BY id, part, step, rest))
    SELECT id, coalesce(list(token ORDER BY part, step) FILTER (step > 0), []) AS tokens
    FROM {KEYWORDS} LEFT JOIN walk USING (id) GROUP BY id)"""


def term_counts(tokens_table: str) -> str:
    return f"""(
        SELECT id, term, count(*) AS n, count(*) / any_value(total) AS tf
        FROM (SELECT id, unnest(tokens) AS term, len(tokens) AS total FROM {tokens_table})
        GROUP BY id, term)"""


def dictionary(tokens_table: str, min_df: int = 2, drop_universal: bool = True) -> str:
    n_docs = f"(SELECT count(*) FROM {tokens_table})"
    return f"""(
        SELECT term, row_number() OVER (ORDER BY term) AS idx, df, ln({n_docs} / df) AS idf
        FROM (SELECT term, count(*) AS df FROM {term_counts(tokens_table)} GROUP BY term)
        WHERE df >= {min_df} AND (10 * df < 9 * {n_docs} OR NOT {drop_universal}))"""


def vectors(tokens_table: str, dictionary_table: str, weight: str) -> str:
    return f"""(
        SELECT id, term, idx, tf, idf,
               ({weight}) / sqrt(sum(({weight}) ** 2) OVER (PARTITION BY id)) AS value
        FROM {term_counts(tokens_table)} JOIN {dictionary_table} USING (term))"""


def binary_vectors(tokens_table: str, min_df: int) -> str:
    return vectors(tokens_table, dictionary(tokens_table, min_df), "1")


def tfidf_vectors(tokens_table: str) -> str:
    return vectors(tokens_table, dictionary(tokens_table), "n * idf")


USERS = """(
    SELECT user_name, row_number() OVER (ORDER BY user_name) AS idx, count(*) AS n
    FROM keyword_users WHERE user_name <> '' GROUP BY user_name HAVING count(*) >= 2)"""

USER_VECTORS = f"""(
    SELECT keyword, user_name, idx, 1 / sqrt(count(*) OVER (PARTITION BY keyword)) AS value
    FROM (SELECT DISTINCT keyword, {trim("user_name")} AS user_name FROM keyword_users)
    JOIN (SELECT {trim("user_name")} AS user_name, min(idx) AS idx FROM {USERS} GROUP BY 1)
    USING (user_name)
    WHERE user_name <> '')"""

EXAMPLE_ENTRIES = """(
    SELECT keyword_id, label, e.idx, e.value
    FROM (SELECT *, unnest(if(len(features) > 0, features, [NULL])) AS e FROM examples))"""

FEATURE_CLASS_COUNTS = f"""(
    SELECT idx, label, count(*) AS n FROM {EXAMPLE_ENTRIES}
    WHERE label IS NOT NULL AND idx IS NOT NULL GROUP BY idx, label)"""

LIFT = f"""(
    SELECT idx, sum(n)::BIGINT AS n, max(n / class_total) / (sum(n) / any_value(total)) AS lift
    FROM (SELECT *, sum(n) OVER (PARTITION BY label) AS class_total, sum(n) OVER () AS total
          FROM {FEATURE_CLASS_COUNTS})
    GROUP BY idx)"""

SCORES = f"""(
    SELECT keyword_id, truth, label, sum(part) AS score
    FROM (SELECT keyword_id, e.label AS truth, w.label, value * weight AS part
          FROM (FROM {EXAMPLE_ENTRIES} UNION ALL SELECT keyword_id, label, 0, 1 FROM examples) e
          JOIN model_weights w USING (idx)
          UNION ALL
          SELECT keyword_id, label, unnest((SELECT list(DISTINCT label) FROM model_weights)), 0
          FROM examples)
    GROUP BY keyword_id, truth, label)"""

PREDICTIONS = f"""(
    SELECT keyword_id, truth, label AS prediction, score FROM {SCORES}
    QUALIFY row_number() OVER (PARTITION BY keyword_id ORDER BY score DESC, label) = 1)"""

MERGED_LABELS = f"""(
    SELECT keyword_id, keyword, coalesce(prediction, label) AS label,
           prediction IS NOT NULL AS predicted
    FROM keywords FULL JOIN {PREDICTIONS} USING (keyword_id))"""


def sparse_entries(source_table: str) -> str:
    """Return SQL that parses valid ``(line_no, id, body)`` rows into sparse entries.

    Each ``body`` starts with its label.
    """
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return rf"""(
        SELECT line_no, id, nullif(try_cast(f[1] AS INTEGER), -999) AS label,
               unnest(if(len(f) > 1, indices, [NULL])) AS idx, unnest(amounts) AS value
        FROM (SELECT line_no, id, regexp_split_to_array(body, '[ \t]') AS f,
                     [try_cast(split_part(e, ':', 1) AS BIGINT) FOR e IN f[2:]] AS indices,
                     [try_cast(split_part(e, ':', 2) AS DOUBLE) FOR e IN f[2:]] AS amounts
              FROM {source_table}
              WHERE regexp_full_match(body, '[+-]?[0-9]{{1,9}}([ \t][0-9]{{1,9}}:{number_pattern})*'))
        WHERE indices = list_sort(list_distinct(indices)) AND NOT list_contains(indices, 0)
          AND len([x FOR x IN amounts IF isfinite(x)]) = len(amounts))"""


KEYED_ENTRIES = sparse_entries(rf"""(
    SELECT id AS line_no, try_cast(split_part(line, chr(9), 1) AS BIGINT) AS id,
           substr(line, strpos(line, chr(9)) + 1) AS body
    FROM {numbered(nonblank(example_lines("keyed")))}
    WHERE regexp_matches(line, '^[0-9]{{1,18}}\t'))""")

TEXT_MODEL = """(
    SELECT label, if(slot > n_dim, 0, slot) AS idx, number::DOUBLE AS weight, n_dim, bias
    FROM (SELECT label, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS slot,
                 split_part(header, ' ', 1)::BIGINT AS n_dim,
                 split_part(header, ' ', 3)::DOUBLE AS bias
          FROM (SELECT split_part(line, chr(9), 1)::INTEGER AS label,
                       regexp_extract_all(split_part(line, chr(9), 2), '[^ ]+') AS numbers,
                       (SELECT line FROM model_lines WHERE NOT contains(line, chr(9))) AS header
                FROM model_lines WHERE contains(line, chr(9)))))"""
