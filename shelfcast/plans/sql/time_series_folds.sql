WITH folds AS (
    SELECT fold::INT AS fold, DATE '2015-03-27' AS train_start,
        DATE '2016-03-27' - 91 * (3 - fold)::INT AS train_end,
        train_end + 1 AS test_start, train_end + 91 AS test_end
    FROM range(3) AS numbers(fold)
), trained AS (
    SELECT folds.*, count(demand) AS train_rows, avg(demand) AS train_mean
    FROM folds
    LEFT JOIN cells ON date BETWEEN train_start AND train_end
    GROUP BY ALL
)
SELECT fold, train_start, train_end, test_start, test_end, train_rows, count(demand) AS test_rows,
    train_mean, sqrt(avg(pow(demand - train_mean, 2))) AS baseline_rmse
FROM trained
LEFT JOIN cells ON date BETWEEN test_start AND test_end
GROUP BY ALL
