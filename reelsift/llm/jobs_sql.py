"""Reference DuckDB SQL implementations of the corpus-wide, word-level jobs."""

NEAR_DUPLICATE_CLASSES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM split),
    shingles AS (SELECT DISTINCT doc_id, words[place:place + 3] AS shingle FROM starts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
        min(reached) AS component_id
    FROM reach GROUP BY doc_id"""

REPEATED_WORDS = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
        QUALIFY count(*) OVER ahead = 35),
    repeats AS (SELECT doc_id, place, true AS repeated FROM windows QUALIFY count(*) OVER (PARTITION BY run) > 1),
    kept AS (
        SELECT doc_id, place, word FROM placed LEFT JOIN repeats USING (doc_id, place)
        QUALIFY count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) = 0),
    joined AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM split LEFT JOIN joined USING (doc_id)"""

BENCHMARK_MATCHES = r"""
    WITH texts AS (
        SELECT true AS is_document, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
        UNION ALL SELECT false, 0, item_id, text FROM benchmark),
    terms AS (
        SELECT * EXCLUDE (text), unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts),
    counted AS (SELECT row_no, id AS doc_id, term, count(*) AS tf FROM terms WHERE is_document GROUP BY ALL),
    corpus AS (SELECT count(DISTINCT row_no) AS n_documents, sum(tf) AS n_terms FROM counted),
    postings AS (
        SELECT *, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w,
            10 + 90 * sum(tf) OVER (PARTITION BY row_no) * n_documents // n_terms AS m
        FROM counted, corpus),
    scored AS (
        SELECT item_id, row_no, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
        FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_document) JOIN postings USING (term)
        GROUP BY ALL)
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scored WHERE score > 0 QUALIFY rank <= 10"""
