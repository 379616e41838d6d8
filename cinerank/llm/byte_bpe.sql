-- Byte-level BPE over the table words(word, bytes), bytes in hex.
-- Each round joins neighbouring tokens with the merge table and contracts the
-- leftmost pair of lowest rank in every word, until no pair can be merged.
-- Where no merge of the new token ranks below it, the other occurrences of that
-- pair would be the next to go, so they are contracted in the same round.
-- Windows run over all words in a row, which costs far less than one window a
-- word; the last token of a word has no pair, so nothing reaches into the next.
WITH RECURSIVE parts AS (
    SELECT word, 0 AS round, first AS pos, v.id
    FROM (SELECT word, bytes, unnest(range(1, length(bytes), 2)) AS first FROM words ANTI JOIN vocabulary USING (bytes)) w
    JOIN vocabulary v ON v.bytes = w.bytes[first:first + 1]
    UNION ALL
    (WITH pairs AS MATERIALIZED (
    SELECT p.*, m.merged, coalesce(m.repeatable, FALSE) AS repeatable
    FROM (
        SELECT *, row_number() OVER tokens AS n,
            CASE WHEN lead(word) OVER tokens = word THEN lead(id) OVER tokens END AS next_id
        FROM parts
        WINDOW tokens AS (ORDER BY word, pos)
    ) p
    LEFT JOIN merges m ON m.left_id = p.id AND m.right_id = p.next_id
    )
    SELECT word, round + 1, pos, CASE WHEN hit THEN merged ELSE id END
    FROM (
        SELECT *, n - 1 - greatest(first_n - 1, max(CASE WHEN hit THEN 0 ELSE n END) OVER (
            ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS hits_before
        FROM (
            SELECT pairs.*, first_n, n = lowest % 4294967296 OR repeatable AND merged = lowest // 4294967296 AS hit
            FROM pairs
            JOIN (
                SELECT word, min(merged * 4294967296 + n) AS lowest, min(n) AS first_n
                FROM pairs GROUP BY word HAVING lowest IS NOT NULL
            ) USING (word)
        )
    )
    WHERE hits_before % 2 = 0)
)
SELECT word, list(id ORDER BY pos) AS ids
FROM parts JOIN (SELECT word, max(round) AS round FROM parts GROUP BY word) USING (word, round)
GROUP BY word
UNION ALL
SELECT word, [id] FROM words JOIN vocabulary USING (bytes)
ORDER BY word
