"""DuckDB reference SQL used to independently verify the results of the tweet queries."""

WORD = r"[\p{L}\p{N}_]"
NON_SPACE = r"[^\p{Z}\t-\r\x{85}]"
SENTIMENTS = "['negative', 'neutral', 'positive']"

WITH_LABELLED = """
WITH labelled AS (
    SELECT DISTINCT id, (polarity // 2)::INT AS label, text
    FROM tweets WHERE text IS NOT NULL AND polarity IN (0, 2, 4)
)"""

WITH_SCORES = f"""{WITH_LABELLED}, scores AS (
    SELECT *, (list_position(logits, list_max(logits)) - 1)::INT AS predicted_label,
        [exp(x - list_max(logits)) FOR x IN logits] AS odds, [x / list_sum(odds) FOR x IN odds] AS p
    FROM (SELECT DISTINCT * FROM tweet_scores WHERE logits IS NOT NULL)
), paired AS (
    SELECT * FROM scores JOIN labelled USING (id)
), classes AS (
    SELECT model, holdout, k::INT AS label,
        count(*) FILTER (truth = k) AS support,
        count(*) FILTER (predicted_label = k) AS n_predicted,
        count(*) FILTER (truth = k AND predicted_label = k) AS hits,
        coalesce(hits / nullif(n_predicted, 0), 0) AS class_precision,
        coalesce(hits / nullif(support, 0), 0) AS class_recall,
        coalesce(2 * hits / nullif(support + n_predicted, 0), 0) AS f1
    FROM (SELECT model, holdout, label AS truth, predicted_label, unnest(range(3)) k FROM paired)
    GROUP BY model, holdout, k
), metrics AS (
    SELECT model, holdout, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy,
        avg(class_precision) AS macro_precision, avg(class_recall) AS macro_recall,
        avg(f1) AS macro_f1, sum(class_precision * support) / n AS weighted_precision,
        sum(class_recall * support) / n AS weighted_recall, sum(f1 * support) / n AS weighted_f1
    FROM classes WHERE support + n_predicted > 0 GROUP BY model, holdout
)"""

# Macro-F1 aggregate over label and predicted_label. Absent classes evaluate to null.
MACRO_F1 = "list_avg([{}])".format(
    ", ".join(
        f"2 * count_if(label = {k} AND predicted_label = {k})"
        f" / nullif(count_if(label = {k}) + count_if(predicted_label = {k}), 0)"
        for k in range(3)
    )
)
PROBABILITY_COLUMNS = (
    "p[1] AS prob_negative, p[2] AS prob_neutral, p[3] AS prob_positive"
)
ARGMAX_LABEL = "(list_position(p, list_max(p)) - 1)::INT"

WITH_VOTES = f"""{WITH_SCORES}, votes AS (
    SELECT id, [(lr.p[k] + svm.p[k] + gbm.p[k]) / 3 FOR k IN [1, 2, 3]] AS p
    FROM (FROM scores WHERE model = 'lr') lr
    JOIN (FROM scores WHERE model = 'svm') svm USING (id)
    JOIN (FROM scores WHERE model = 'gbm') gbm USING (id)
)"""

WITH_BLENDS = f"""{WITH_VOTES}, complete AS (
    SELECT * FROM paired WHERE model IN ('lr', 'svm', 'gbm', 'epoch1', 'epoch2', 'epoch3', 'epoch4')
    QUALIFY count(*) OVER (PARTITION BY id, holdout) = 7
), top_checkpoints AS (
    SELECT model, {MACRO_F1} AS macro_f1
    FROM complete WHERE holdout = 'val' AND model LIKE 'epoch_' GROUP BY model
    QUALIFY macro_f1 >= max(macro_f1) OVER () - 1e-12
), blends AS (
    SELECT id, holdout, text, label, step, step / 20 AS alpha,
        [alpha * two[k] + (1 - alpha) * one[k] FOR k IN [1, 2, 3]] AS p,
        {ARGMAX_LABEL} AS predicted_label
    FROM (
        SELECT id, holdout, text, label, votes.p AS one, complete.p AS two,
            unnest(range(21))::INT AS step
        FROM complete JOIN votes USING (id)
        WHERE model = (SELECT coalesce(min(model), 'epoch1') FROM top_checkpoints)
    )
), tried AS (
    SELECT step, alpha, count(*) AS n, {MACRO_F1} AS macro_f1
    FROM blends WHERE holdout = 'val' GROUP BY step, alpha
), best AS (
    SELECT coalesce(min(step), 10) AS step
    FROM tried WHERE macro_f1 > 0 AND macro_f1 >= (SELECT max(macro_f1) FROM tried) - 1e-12
)"""

TWEET_CLASS_BALANCE = f"""{WITH_LABELLED}
SELECT label, {SENTIMENTS}[label + 1] AS sentiment, n, n / sum(n) OVER () AS share,
    sum(n) OVER () / (count(*) OVER () * n) AS class_weight
FROM (SELECT label, count(*) AS n FROM labelled GROUP BY label)
"""

TWEET_LENGTH_HISTOGRAM = f"""{WITH_LABELLED}, ranges AS (
    SELECT label, (min(length(text)) = max(length(text)))::INT / 2 AS margin,
        min(length(text)) - margin AS lo, max(length(text)) + margin AS hi
    FROM labelled GROUP BY label
), counted AS (
    SELECT label, least(floor(40 * (length(text) - lo) / (hi - lo)), 39) AS bin, count(*) AS n
    FROM labelled JOIN ranges USING (label) GROUP BY ALL
)
SELECT label, grid.bin, lo + grid.bin * (hi - lo) / 40 AS bin_start,
    lo + (grid.bin + 1) * (hi - lo) / 40 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges) grid LEFT JOIN counted USING (label, bin)
"""

TWEET_TOP_TERMS = f"""{WITH_LABELLED}, counted AS (
    SELECT label, term, count(*) AS n
    FROM (SELECT label, unnest(regexp_extract_all(lower(text), '{WORD}{{2,}}')) term FROM labelled)
    WHERE label <> 1 AND term NOT IN (SELECT term FROM lexicon WHERE kind = 'stop') GROUP BY ALL
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, term)::INT AS place, term, n
FROM counted QUALIFY place <= 20
"""

TWEET_STYLE_FEATURES = rf"""
WITH texts AS (
    SELECT id, text, (SELECT list(term) FROM lexicon WHERE kind = 'emoji') AS emoji
    FROM tweets WHERE text IS NOT NULL
)
SELECT id, length(text)::INT AS char_count,
    len(regexp_extract_all(text, '{NON_SPACE}+'))::INT AS word_count,
    len(regexp_extract_all(text, 'http{NON_SPACE}+'))::INT AS url_count,
    len(regexp_extract_all(text, '@{WORD}+'))::INT AS mention_count,
    len(regexp_extract_all(text, '#{WORD}+'))::INT AS hashtag_count,
    (length(text) - length(replace(text, '!', '')))::INT AS exclamation_count,
    (length(text) - length(replace(text, '?', '')))::INT AS question_count,
    len(regexp_extract_all(text, '\p{{Lu}}')) / (length(text) + 1) AS uppercase_ratio,
    len([c FOR c IN string_split(text, '') IF list_contains(emoji, c)])::INT AS emoji_count
FROM texts
"""

TWEET_STRATIFIED_SPLIT = f"""{WITH_LABELLED}, ranked AS (
    SELECT id, label, count(*) OVER (PARTITION BY label) AS n,
        row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id), id) AS place
    FROM labelled
)
SELECT id, label, CASE WHEN place <= 70 * n // 100 THEN 'train'
    WHEN place <= 85 * n // 100 THEN 'val' ELSE 'test' END AS split
FROM ranked
"""

TWEET_BATCH_SCORE = f"""
WITH summed AS (
    SELECT id, CASE WHEN embedding IS NOT NULL THEN
        [list_sum([embedding[j + 1]::DOUBLE FOR j IN range(k, 16, 3)]) FOR k IN range(3)]
    END AS logits
    FROM tweet_embeddings
), scored AS (
    SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS odds,
        [x / list_sum(odds) FOR x IN odds] AS p
    FROM summed
)
SELECT id, (list_position(logits, list_max(logits)) - 1)::INT AS predicted_label,
    {PROBABILITY_COLUMNS}
FROM scored
"""

TWEET_SOFT_VOTE = f"""{WITH_VOTES}
SELECT id, {ARGMAX_LABEL} AS predicted_label, {PROBABILITY_COLUMNS} FROM votes
"""

TWEET_BEST_CHECKPOINT = f"""{WITH_SCORES}, checkpoints AS (
    SELECT model, n, macro_f1, macro_f1 >= max(macro_f1) OVER () - 1e-12 AS on_top
    FROM metrics WHERE holdout = 'val' AND model IN ('epoch1', 'epoch2', 'epoch3', 'epoch4')
)
SELECT model, n, macro_f1, model = min(model) FILTER (on_top) OVER () AS is_best FROM checkpoints
"""

TWEET_BLEND_SEARCH = (
    f"{WITH_BLENDS} SELECT *, step = (SELECT step FROM best) AS is_best FROM tried"
)

TWEET_BLEND_EXPORT = f"""{WITH_BLENDS}
SELECT id, text, label, predicted_label, {SENTIMENTS}[predicted_label + 1] AS predicted_sentiment,
    {PROBABILITY_COLUMNS}
FROM blends WHERE holdout = 'test' AND step = (SELECT step FROM best)
"""

TWEET_CONFUSION_MATRIX = f"""{WITH_SCORES}
SELECT model, holdout, (cell // 3)::INT AS label, (cell % 3)::INT AS predicted_label,
    count(*) FILTER (cell = own_cell) AS n
FROM (
    SELECT model, holdout, label * 3 + predicted_label AS own_cell, unnest(range(9)) AS cell
    FROM paired
)
GROUP BY model, holdout, cell
"""

TWEET_CLASS_REPORT = f"""{WITH_SCORES}
SELECT model, holdout, label, {SENTIMENTS}[label + 1] AS sentiment, support, n_predicted,
    class_precision, class_recall, f1
FROM classes
"""

TWEET_CLASSIFICATION_METRICS = f"{WITH_SCORES} SELECT * FROM metrics"
