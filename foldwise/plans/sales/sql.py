"""Reference DuckDB SQL for the sales queries, used to verify their results independently."""

from foldwise.plans.trips.sql import ERROR_COLUMNS, PSI_CTES

# Shared CTEs: deduplicated rows, rows with non-null sales, folds, and validation rows with sales.
WITH_SALES = """
WITH RECURSIVE days AS (
    SELECT DISTINCT * FROM daily_sales
), observed AS (
    SELECT series_id, sales_date, sales, sales_date - DATE '1970-01-01' AS day
    FROM days WHERE sales IS NOT NULL
), folds AS (
    SELECT fold, first_day + 182 + 28 * fold AS cutoff
    FROM (
        SELECT *, unnest(range((last_day - first_day) // 28))::INT AS fold
        FROM (SELECT min(sales_date) AS first_day, max(sales_date) AS last_day FROM days)
    )
    WHERE cutoff + 27 <= last_day
), validation AS (
    SELECT * FROM observed JOIN folds ON sales_date BETWEEN cutoff AND cutoff + 27
)"""

SERIES_WINDOW_PREFIX = "PARTITION BY series_id ORDER BY day RANGE BETWEEN"

WITH_BASELINES = f"""{WITH_SALES}, baselines AS (
    SELECT v.series_id, v.sales_date, v.fold, v.sales, arg_max(t.sales, t.day) AS naive,
        coalesce(arg_max(t.sales, t.day) FILTER ((v.day - t.day) % 7 = 0), naive) AS seasonal_naive,
        CASE WHEN count(*) > 1 THEN regr_intercept(t.sales, t.day - v.day) ELSE naive END AS trend,
        coalesce(
            avg(t.sales) FILTER ((v.day - t.day) % 7 = 0 AND t.sales_date >= v.cutoff - 28), naive
        ) AS model
    FROM validation v JOIN observed t ON t.series_id = v.series_id AND t.sales_date < v.cutoff
    GROUP BY v.series_id, v.sales_date, v.fold, v.sales
)"""

SALES_ROLLING_FOLDS = f"""{WITH_SALES}
SELECT fold, series_id, sales_date,
    CASE WHEN sales_date < cutoff THEN 'train' ELSE 'val' END AS split, sales
FROM days JOIN folds ON sales_date BETWEEN cutoff - 182 AND cutoff + 27
"""

SALES_EXPANDING_FOLDS = f"""{WITH_SALES}
SELECT fold, series_id, cutoff,
    count(*) FILTER (sales_date < cutoff) AS n_train,
    count(*) FILTER (sales_date >= cutoff) AS n_val,
    min(sales_date) FILTER (sales_date < cutoff) AS train_first,
    max(sales_date) FILTER (sales_date < cutoff) AS train_last,
    min(sales_date) FILTER (sales_date >= cutoff) AS val_first,
    max(sales_date) FILTER (sales_date >= cutoff) AS val_last
FROM days JOIN folds ON sales_date <= cutoff + 27 GROUP BY ALL
"""

SALES_FOLD_PREPROCESS = f"""{WITH_SALES}, fitted AS (
    SELECT fold, series_id, min(price) = max(price) AS constant,
        CASE WHEN constant THEN min(price) ELSE avg(price) END AS train_mean,
        CASE WHEN constant THEN 1 ELSE stddev_pop(price) END AS train_scale
    FROM days JOIN folds ON sales_date BETWEEN cutoff - 182 AND cutoff - 1 GROUP BY fold, series_id
)
SELECT series_id, sales_date, fold, train_mean, train_scale,
    coalesce(price, train_mean) AS price_filled,
    (price_filled - train_mean) / train_scale AS price_scaled
FROM days JOIN folds ON sales_date BETWEEN cutoff AND cutoff + 27
LEFT JOIN fitted USING (fold, series_id)
"""

SALES_PAST_ONLY_FEATURES = f"""{WITH_SALES}
SELECT d.series_id, d.sales_date,
    max(p.sales) FILTER (p.sales_date = d.sales_date - 1) AS lag1,
    max(p.sales) FILTER (p.sales_date = d.sales_date - 7) AS lag7,
    count(p.sales)::INT AS n7, avg(p.sales) AS mean7, stddev_samp(p.sales) AS std7
FROM days d LEFT JOIN observed p
    ON p.series_id = d.series_id AND p.sales_date BETWEEN d.sales_date - 7 AND d.sales_date - 1
GROUP BY d.series_id, d.sales_date
"""

SALES_KNOWN_AT_JOIN = f"""{WITH_SALES}
SELECT d.series_id, d.sales_date, n.notice_id, n.price AS known_price,
    n.promotion AS known_promotion, n.weather AS known_weather
FROM days d LEFT JOIN sales_notices n
    ON n.series_id = d.series_id AND valid_from <= sales_date AND known_at < sales_date::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY d.series_id, d.sales_date ORDER BY valid_from DESC, known_at DESC, notice_id DESC
) = 1
"""

SALES_PAST_TARGET_ENCODING = f"""{WITH_SALES}
SELECT series_id, sales_date, category,
    count(sales) OVER earlier AS n_earlier, avg(sales) OVER earlier AS category_mean
FROM days
WINDOW earlier AS (
    PARTITION BY category ORDER BY sales_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
"""

SALES_NESTED_TUNING = f"""{WITH_SALES}, errors AS (
    SELECT r.series_id, r.sales_date, weeks, abs(r.sales - avg(p.sales)) AS error
    FROM (SELECT *, unnest([1, 2, 4, 8]) AS weeks FROM observed) r
    JOIN observed p ON p.series_id = r.series_id AND p.day % 7 = r.day % 7
        AND p.day BETWEEN r.day - 7 * weeks AND r.day - 7
    GROUP BY r.series_id, r.sales_date, r.day, r.sales, weeks HAVING max(p.day) = r.day - 7
), trials AS (
    SELECT fold, series_id, weeks AS best_weeks,
        avg(error) FILTER (sales_date < cutoff) AS tail_mae,
        count(*) FILTER (sales_date >= cutoff) AS n_val,
        avg(error) FILTER (sales_date >= cutoff) AS val_mae
    FROM errors JOIN folds ON sales_date BETWEEN cutoff - 28 AND cutoff + 27
    GROUP BY fold, series_id, weeks
    QUALIFY tail_mae <= min(tail_mae) OVER (PARTITION BY fold, series_id) + 1e-9
)
SELECT * FROM trials QUALIFY best_weeks = min(best_weeks) OVER (PARTITION BY fold, series_id)
"""

SALES_FOLD_METRICS = f"""{WITH_SALES}, errors AS (
    SELECT sales_date, sales - avg(sales) OVER ({SERIES_WINDOW_PREFIX} 7 PRECEDING AND 1 PRECEDING) AS error
    FROM observed
), per_fold AS (
    SELECT fold, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
    FROM errors JOIN folds ON sales_date BETWEEN cutoff AND cutoff + 27
    WHERE error IS NOT NULL GROUP BY fold
)
SELECT *, avg(mae) OVER () AS mean_mae, var_samp(mae) OVER () AS var_mae,
    avg(rmse) OVER () AS mean_rmse, var_samp(rmse) OVER () AS var_rmse
FROM per_fold
"""

SALES_SPLIT_LEAK_AUDIT = f"""{WITH_SALES}, splits AS (
    SELECT 'random' AS scheme, series_id, sales_date,
        md5('42:' || series_id || ':' || sales_date) < '3' AS validates
    FROM days
    UNION ALL
    SELECT 'chronological', series_id, sales_date, sales_date > max(sales_date) OVER () - 112
    FROM days
), marked AS (
    SELECT *, min(sales_date) FILTER (validates) OVER (PARTITION BY scheme, series_id) AS first_val
    FROM splits
)
SELECT scheme, series_id, count(*) FILTER (NOT validates) AS n_train,
    count(*) FILTER (validates) AS n_val, first_val,
    count(*) FILTER (NOT validates AND sales_date >= first_val) AS leaked, leaked > 0 AS has_leak
FROM marked GROUP BY scheme, series_id, first_val
"""

SALES_LEAKAGE_INFLATION = f"""{WITH_SALES}, forecasts AS (
    SELECT sales,
        avg(sales) OVER ({SERIES_WINDOW_PREFIX} 7 PRECEDING AND 1 PRECEDING) AS past_only,
        avg(sales) OVER ({SERIES_WINDOW_PREFIX} 6 PRECEDING AND CURRENT ROW) AS includes_today,
        avg(sales) OVER ({SERIES_WINDOW_PREFIX} 3 PRECEDING AND 3 FOLLOWING) AS centred
    FROM observed QUALIFY past_only IS NOT NULL
), errors AS (
    SELECT variant, count(*) AS n, avg(abs(sales - forecast)) AS mae,
        sqrt(avg(pow(sales - forecast, 2))) AS rmse
    FROM (UNPIVOT forecasts ON past_only, includes_today, centred INTO NAME variant VALUE forecast)
    GROUP BY variant
)
SELECT *, mae / nullif(max(mae) FILTER (variant = 'past_only') OVER (), 0) AS mae_ratio FROM errors
"""

SALES_BASELINE_FORECASTS = f"{WITH_BASELINES} SELECT * EXCLUDE (model) FROM baselines"

SALES_BASELINE_COMPARISON = f"""{WITH_BASELINES}, errors AS (
    SELECT fold, baseline, count(*) AS n, avg(abs(sales - forecast)) AS baseline_mae,
        avg(abs(sales - model)) AS model_mae, model_mae < baseline_mae - 1e-9 AS beats
    FROM (UNPIVOT baselines ON naive, seasonal_naive, trend INTO NAME baseline VALUE forecast)
    GROUP BY fold, baseline
)
SELECT *, bool_and(beats) OVER (PARTITION BY baseline) AS beats_always FROM errors
"""

SALES_PREDICTION_INTERVALS = f"""{WITH_SALES}, seasonal AS (
    SELECT r.series_id, r.sales_date, r.sales, p.sales AS forecast
    FROM observed r JOIN observed p ON p.series_id = r.series_id AND p.day = r.day - 7
), known AS (
    SELECT fold, cutoff, series_id, count(*) AS m, list_sort(list(sales - forecast)) AS residuals
    FROM seasonal JOIN folds ON sales_date < cutoff GROUP BY ALL HAVING m >= 20
)
SELECT series_id, sales_date, fold, sales, forecast,
    forecast + residuals[(m + 19) // 20] AS lower_bound,
    forecast + residuals[(19 * m + 19) // 20] AS upper_bound,
    sales BETWEEN lower_bound AND upper_bound AS covered
FROM seasonal JOIN known USING (series_id) WHERE sales_date BETWEEN cutoff AND cutoff + 27
"""

SALES_FINAL_HOLDOUT = f"""{WITH_SALES}
SELECT series_id, holdout_start,
    count(*) FILTER (sales_date < holdout_start) AS n_development,
    count(*) FILTER (sales_date >= holdout_start) AS n_holdout,
    max(sales_date) FILTER (sales_date < holdout_start) AS last_development,
    min(sales_date) FILTER (sales_date >= holdout_start) AS first_holdout
FROM (SELECT *, max(sales_date) OVER () - 27 AS holdout_start FROM days) GROUP BY ALL
"""

SALES_DRIFT_TRIGGERED_REFIT = f"""{WITH_SALES}, weeks AS (
    SELECT series_id, date_trunc('week', sales_date)::DATE AS week_start, avg(sales) AS week_mean,
        row_number() OVER (PARTITION BY series_id ORDER BY week_start) AS turn
    FROM observed GROUP BY series_id, week_start
), replay AS (
    SELECT *, NULL::DOUBLE AS forecast, true AS refit, 1 AS n_fits FROM weeks WHERE turn = 1
    UNION ALL
    SELECT w.*, level, abs(w.week_mean - level) > 0.25 * abs(level) + 1e-9 AS missed,
        n_fits + missed::INT
    FROM (SELECT *, CASE WHEN refit THEN week_mean ELSE forecast END AS level FROM replay) r
    JOIN weeks w ON w.series_id = r.series_id AND w.turn = r.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay
"""

SALES_FEATURE_DRIFT = f"""{WITH_SALES}, long AS (
    SELECT date_trunc('week', sales_date)::DATE AS period,
        unnest(['sales', 'price']) AS feature, unnest([sales, price]) AS value
    FROM days
), baseline AS (
    SELECT * FROM long WHERE value IS NOT NULL AND period < (SELECT min(period) + 56 FROM long)
), later AS (
    SELECT * FROM long WHERE value IS NOT NULL AND period >= (SELECT min(period) + 56 FROM long)
), {PSI_CTES}
SELECT feature, period AS week_start, n, psi, alert FROM stability
"""

SALES_ERROR_DRIFT = f"""{WITH_SALES}, scored AS (
    SELECT category, date_trunc('week', sales_date)::DATE AS week_start,
        sales - avg(sales) OVER ({SERIES_WINDOW_PREFIX} 7 PRECEDING AND 1 PRECEDING) AS residual
    FROM observed JOIN days USING (series_id, sales_date, sales) QUALIFY residual IS NOT NULL
), marked AS (
    SELECT *, week_start < min(week_start) OVER (PARTITION BY category) + 56 AS early FROM scored
), compared AS (
    SELECT *, avg(abs(residual)) FILTER (early) OVER (PARTITION BY category) AS baseline_mae
    FROM marked
)
SELECT category, week_start, {ERROR_COLUMNS}, baseline_mae,
    NOT early AND mae > 1.25 * baseline_mae AS alert
FROM compared GROUP BY category, week_start, early, baseline_mae
"""

SALES_LOOKAHEAD_AUDIT = """
WITH days AS (
    SELECT DISTINCT series_id, sales_date, category, sales, price FROM daily_sales
), cutoffs AS (
    SELECT DISTINCT sales_date AS cutoff
    FROM days, (SELECT min(sales_date) + 182 AS first FROM days)
    WHERE sales_date >= first AND (sales_date - first) % 28 = 0
), versions AS (
    SELECT cutoff, informed, series_id, category, sales_date - cutoff AS ahead,
        if(informed OR ahead < 0, sales, NULL) AS sales,
        if(informed OR ahead < 0, price, NULL) AS price
    FROM days, cutoffs, (VALUES (true), (false)) AS kinds(informed)
    WHERE informed OR sales_date <= cutoff
), built AS (
    SELECT cutoff, informed, series_id,
        avg(sales) FILTER (ahead BETWEEN -7 AND -1) OVER own AS past_mean7,
        avg(sales) FILTER (ahead BETWEEN -3 AND 3) OVER own AS centred_mean7,
        price AS same_day_price,
        avg(price) OVER own AS overall_price,
        avg(sales) OVER kin AS category_mean,
        avg(sales) FILTER (ahead < 0) OVER kin AS past_category_mean
    FROM versions
    WINDOW own AS (PARTITION BY cutoff, informed, series_id),
        kin AS (PARTITION BY cutoff, informed, category)
    QUALIFY ahead = 0
), paired AS (
    SELECT cutoff, feature,
        max(value) FILTER (informed) AS whole, max(value) FILTER (NOT informed) AS known
    FROM built UNPIVOT INCLUDE NULLS (value FOR feature IN (
        past_mean7, centred_mean7, same_day_price, overall_price, category_mean, past_category_mean
    ))
    GROUP BY cutoff, feature, series_id
)
SELECT cutoff, feature, count(*) AS n,
    count(*) FILTER (
        (whole IS NULL) <> (known IS NULL) OR abs(whole - known) > 1e-9 * greatest(1, abs(whole))
    ) AS n_changed,
    n_changed > 0 AS has_leak
FROM paired GROUP BY cutoff, feature
"""
