-- Every setting with its range, ends included, and its prior.
SELECT setting, low::DOUBLE AS low, high::DOUBLE AS high, prior
FROM (VALUES
    ('learning_rate', 1e-07, 1.0, 'log-uniform'),
    ('num_leaves', 2, 100, 'integer'),
    ('max_depth', 0, 100, 'integer'),
    ('min_child_samples', 1, 50, 'integer'),
    ('max_bin', 100, 1000, 'integer'),
    ('subsample', 0.01, 1.0, 'uniform'),
    ('subsample_freq', 0, 10, 'integer'),
    ('colsample_bytree', 0.01, 1.0, 'uniform'),
    ('min_child_weight', 1e-07, 10, 'uniform'),
    ('subsample_for_bin', 100000, 500000, 'integer'),
    ('reg_lambda', 1e-09, 1000, 'log-uniform'),
    ('reg_alpha', 1e-09, 1.0, 'log-uniform'),
    ('scale_pos_weight', 1e-06, 500, 'log-uniform'),
    ('n_estimators', 50, 500, 'integer')
) AS space(setting, low, high, prior)
