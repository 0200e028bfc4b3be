"""Reference implementations of the model jobs, fitting one symbol at a time with NumPy least squares."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from quartermill.plans import features_sql
from quartermill.schemas import COEFFICIENTS, PREDICTORS, TARGET
from tests.support.comparison import query_rows

Rows = list[dict]


def feature_series(
    data_dir: str, query: str = features_sql.MODEL_FEATURES
) -> dict[str, Rows]:
    series = defaultdict(list)
    for row in query_rows(f"FROM ({query}) ORDER BY period", data_dir):
        series[row["symbol"]].append(row)
    return dict(series)


def drop_null_rows(rows: Rows) -> Rows:
    return [row for row in rows if None not in row.values()]


def load_histories(data_dir: str, min_rows: int = 10) -> dict[str, Rows]:
    return {
        symbol: drop_null_rows(rows)
        for symbol, rows in feature_series(data_dir).items()
        if len(drop_null_rows(rows)) >= min_rows
    }


def load_sectors(data_dir: str) -> dict[str, str]:
    companies = query_rows("FROM companies WHERE sector IS NOT NULL", data_dir)
    return defaultdict(
        lambda: "(none)", {row["symbol"]: row["sector"] for row in companies}
    )


def split(rows: Sequence) -> tuple[Sequence, Sequence]:
    train_size = len(rows) * 4 // 5
    return rows[:train_size], rows[train_size:]


def build_pooled_splits(
    data_dir: str, by_sector: bool
) -> dict[str | None, tuple[Rows, Rows]]:
    pooled_splits = defaultdict(lambda: ([], []))
    sector_by_symbol = load_sectors(data_dir)
    for symbol, rows in load_histories(data_dir).items():
        for pooled_rows, split_rows in zip(
            pooled_splits[sector_by_symbol[symbol] if by_sector else None], split(rows)
        ):
            pooled_rows.extend(split_rows)
    return dict(pooled_splits)


def get_column(rows: Rows, name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def build_feature_matrix(rows: Rows) -> np.ndarray:
    return np.array([[row[name] for name in PREDICTORS] for row in rows])


def fit(rows: Rows, excluded_feature: str | None = None) -> np.ndarray:
    x = build_feature_matrix(rows)
    y = get_column(rows, TARGET)
    feature_mask = (np.ptp(x, axis=0) > 1e-13 * np.abs(x).max(axis=0)) & (
        np.array(PREDICTORS) != excluded_feature
    )
    slopes = np.linalg.lstsq(
        (x - x.mean(axis=0)) * feature_mask, y - y.mean(), rcond=1e-10
    )[0]
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


def fit_ridge(rows: Rows, penalty: float) -> np.ndarray:
    x = build_feature_matrix(rows)
    y = get_column(rows, TARGET)
    scale = np.where(x.std(axis=0) < 1e-9, np.inf, x.std(axis=0))
    augmented_x = np.vstack(
        [(x - x.mean(axis=0)) / scale, np.sqrt(penalty) * np.eye(4)]
    )
    slopes = (
        np.linalg.lstsq(augmented_x, np.append(y - y.mean(), np.zeros(4)))[0] / scale
    )
    return np.array([y.mean() - x.mean(axis=0) @ slopes, *slopes])


NAIVE_MODEL = np.zeros(5)


def predict(model: np.ndarray, rows: Rows) -> np.ndarray:
    return model[0] + build_feature_matrix(rows) @ model[1:]


def apply_eps_growth(rows: Rows, growth: np.ndarray) -> np.ndarray:
    return get_column(rows, "current_eps") * (1 + growth)


def compute_actual_eps(rows: Rows) -> np.ndarray:
    return apply_eps_growth(rows, get_column(rows, TARGET))


def compute_residuals(model: np.ndarray, rows: Rows) -> np.ndarray:
    return compute_actual_eps(rows) - apply_eps_growth(rows, predict(model, rows))


def root_mean_square(values: Sequence[float]) -> float:
    return float(np.linalg.norm(values) / np.sqrt(len(values)))


def compute_rmse_metrics(model: np.ndarray, rows: Rows) -> dict:
    return {
        "rmse_lr": root_mean_square(compute_residuals(model, rows)),
        "rmse_naive": root_mean_square(compute_residuals(NAIVE_MODEL, rows)),
    }


def compute_mape_metrics(model: np.ndarray, rows: Rows) -> dict:
    def compute_mape(coefficients: np.ndarray) -> float | None:
        relative_errors = [
            abs(residual / actual)
            for residual, actual in zip(
                compute_residuals(coefficients, rows), compute_actual_eps(rows)
            )
            if actual
        ]
        return (
            100 * sum(relative_errors) / len(relative_errors)
            if relative_errors
            else None
        )

    return {"mape_lr": compute_mape(model), "mape_naive": compute_mape(NAIVE_MODEL)}


def evaluate_forecasts(data_dir: str) -> Iterator[dict]:
    for symbol, rows in feature_series(data_dir).items():
        result = {
            "symbol": symbol,
            "total_rows": len(rows),
            "clean_rows": len(drop_null_rows(rows)),
        }
        result |= dict.fromkeys(
            ["test_rows", "rmse_lr", "rmse_naive", "mape_lr", "mape_naive"]
        )
        if result["clean_rows"] < 10:
            yield result | {"verdict": "INSUFFICIENT_DATA"}
            continue
        train, test = split(drop_null_rows(rows))
        result |= (
            {"test_rows": len(test)}
            | compute_rmse_metrics(fit(train), test)
            | compute_mape_metrics(fit(train), test)
        )
        yield result | {
            "verdict": "BEATS" if result["rmse_lr"] < result["rmse_naive"] else "FAILS"
        }


def evaluate_forecasts_unmasked(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir, min_rows=2).items():
        train, test = split(rows)
        has_zero_actual = not compute_actual_eps(test).all()
        mape_metrics = {
            name: np.inf if has_zero_actual else value
            for name, value in compute_mape_metrics(fit(train), test).items()
        }
        yield {
            "symbol": symbol,
            "clean_rows": len(rows),
            "test_rows": len(test),
            **mape_metrics,
            "has_zero_actual": has_zero_actual,
        }


def fit_symbol_models(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir).items():
        train, _ = split(rows)
        train_summary = {
            "train_rows": len(train),
            "train_start": train[0]["period"],
            "train_end": train[-1]["period"],
        }
        yield {"symbol": symbol} | train_summary | dict(zip(COEFFICIENTS, fit(train)))


def holdout_forecasts(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir).items():
        train, test = split(rows)
        predictions = predict(fit(train), test)
        for row, growth, actual, forecast in zip(
            test,
            predictions,
            compute_actual_eps(test),
            apply_eps_growth(test, predictions),
        ):
            yield {
                "symbol": symbol,
                "period": row["period"],
                "predicted_growth": growth,
                "actual_eps": actual,
                "forecast_lr": forecast,
                "forecast_naive": row["current_eps"],
                "residual": actual - forecast,
            }


def residual_diagnostics(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir).items():
        train, test = split(rows)
        residuals = compute_residuals(fit(train), test)
        abs_residuals = np.abs(residuals)
        period_ordinals = [row["period"].toordinal() for row in test]
        yield {
            "symbol": symbol,
            "test_rows": len(test),
            "mean_residual": residuals.mean(),
            "residual_stddev": residuals.std(ddof=1),
            "max_abs_residual": abs_residuals.max(),
            "durbin_watson": (
                (np.diff(residuals) ** 2).sum() / (abs_residuals**2).sum()
                if abs_residuals.max() >= 1e-9
                else None
            ),
            "spread_trend": (
                np.corrcoef(abs_residuals, period_ordinals)[0, 1]
                if np.ptp(abs_residuals) >= 1e-9
                else None
            ),
        }


def is_scorable(row: dict) -> bool:
    return bool(row["current_eps"]) and all(
        row[name] is not None for name in PREDICTORS
    )


def _iter_latest_scorable_rows(data_dir: str) -> Iterator[tuple[dict, Rows]]:
    for rows in feature_series(data_dir).values():
        if len(drop_null_rows(rows)) >= 10 and is_scorable(rows[-1]):
            yield rows[-1], drop_null_rows(rows)


def next_quarter_forecast(data_dir: str) -> Iterator[dict]:
    for latest_row, rows in _iter_latest_scorable_rows(data_dir):
        (growth,) = predict(fit(rows), [latest_row])
        yield {
            "symbol": latest_row["symbol"],
            "period": latest_row["period"],
            "train_rows": len(rows),
            "current_eps": latest_row["current_eps"],
            "predicted_growth": growth,
            "forecast_eps": latest_row["current_eps"] * (1 + growth),
        }


def recursive_eps_forecast(data_dir: str) -> Iterator[dict]:
    for state, rows in _iter_latest_scorable_rows(data_dir):
        key = {"symbol": state["symbol"], "period": state["period"]}
        for horizon in range(1, 5):
            (growth,) = predict(fit(rows), [state])
            state = state | {
                "eps_momentum_qoq": growth,
                "current_eps": state["current_eps"] * (1 + growth),
            }
            yield key | {
                "horizon": horizon,
                "predicted_growth": growth,
                "forecast_eps": state["current_eps"],
            }


def walk_forward_backtest(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir, min_rows=11).items():
        rmse_lr = root_mean_square(
            [
                compute_residuals(fit(rows[:index]), [rows[index]])
                for index in range(10, len(rows))
            ]
        )
        rmse_naive = root_mean_square(compute_residuals(NAIVE_MODEL, rows[10:]))
        verdict = "BEATS" if rmse_naive - rmse_lr > 1e-9 else "FAILS"
        yield {
            "symbol": symbol,
            "test_rows": len(rows) - 10,
            "rmse_lr": rmse_lr,
            "rmse_naive": rmse_naive,
            "verdict": verdict,
        }


def feature_ablation(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir).items():
        train, test = split(rows)
        for feature in PREDICTORS:
            rmse_full, rmse_without = (
                root_mean_square(compute_residuals(fit(train, excluded), test))
                for excluded in (None, feature)
            )
            yield {
                "symbol": symbol,
                "left_out": feature,
                "rmse_full": rmse_full,
                "rmse_without": rmse_without,
            }


def ridge_model_selection(data_dir: str) -> Iterator[dict]:
    for symbol, rows in load_histories(data_dir).items():
        train, test = split(rows)
        inner_train, validation = split(train)
        rmse_by_penalty = {
            candidate: root_mean_square(
                compute_residuals(fit_ridge(inner_train, candidate), validation)
            )
            for candidate in (0.1, 1.0, 10.0, 1e2, 1e3)
        }
        best_penalty = max(
            candidate
            for candidate, rmse in rmse_by_penalty.items()
            if rmse <= min(rmse_by_penalty.values()) + 1e-9
        )
        yield {
            "symbol": symbol,
            "penalty": best_penalty,
            "validation_rmse": rmse_by_penalty[best_penalty],
            "rmse_ridge": root_mean_square(
                compute_residuals(fit_ridge(train, best_penalty), test)
            ),
            "rmse_naive": root_mean_square(compute_residuals(NAIVE_MODEL, test)),
        }


def smoothing_baseline(data_dir: str) -> Iterator[dict]:
    def compute_smoothed_levels(earnings: np.ndarray, alpha: float) -> list[float]:
        levels = [earnings[0]]
        for value in earnings[1:]:
            levels.append(alpha * value + (1 - alpha) * levels[-1])
        return levels

    for symbol, rows in feature_series(data_dir).items():
        earnings = np.array(
            [row["current_eps"] for row in rows if row["current_eps"] is not None]
        )
        if len(earnings) < 10:
            continue
        test_size = len(split(earnings)[1])
        residuals_by_alpha = {
            tenths / 10: earnings[1:]
            - compute_smoothed_levels(earnings, tenths / 10)[:-1]
            for tenths in range(1, 11)
        }
        train_rmse_by_alpha = {
            alpha: root_mean_square(residuals[:-test_size])
            for alpha, residuals in residuals_by_alpha.items()
        }
        best_alpha = max(
            candidate
            for candidate, rmse in train_rmse_by_alpha.items()
            if rmse <= min(train_rmse_by_alpha.values()) + 1e-9
        )
        yield {
            "symbol": symbol,
            "test_rows": test_size,
            "alpha": best_alpha,
            "rmse_smoothed": root_mean_square(
                residuals_by_alpha[best_alpha][-test_size:]
            ),
            "rmse_naive": root_mean_square(residuals_by_alpha[1.0][-test_size:]),
            "next_eps": compute_smoothed_levels(earnings, best_alpha)[-1],
        }


def _evaluate_shared_model(train: Rows, test: Rows) -> dict:
    counts = {
        "symbols": len({row["symbol"] for row in train}),
        "train_rows": len(train),
        "test_rows": len(test),
    }
    return (
        counts
        | dict(zip(COEFFICIENTS, fit(train)))
        | compute_rmse_metrics(fit(train), test)
    )


def pooled_model(data_dir: str) -> Iterator[dict]:
    return (
        _evaluate_shared_model(*splits)
        for splits in build_pooled_splits(data_dir, by_sector=False).values()
    )


def sector_models(data_dir: str) -> Iterator[dict]:
    return (
        {"sector": sector} | _evaluate_shared_model(*splits)
        for sector, splits in build_pooled_splits(data_dir, by_sector=True).items()
    )


def score_latest_quarters(data_dir: str) -> Iterator[dict]:
    symbol_models = {
        symbol: fit(split(rows)[0]) for symbol, rows in load_histories(data_dir).items()
    }
    pooled_splits = build_pooled_splits(data_dir, by_sector=True) | build_pooled_splits(
        data_dir, by_sector=False
    )
    shared_models = {sector: fit(train) for sector, (train, _) in pooled_splits.items()}
    sector_by_symbol = load_sectors(data_dir)
    for symbol, (*_, latest_row) in feature_series(data_dir).items():
        model_by_scope = {
            "symbol": symbol_models.get(symbol),
            "sector": shared_models.get(sector_by_symbol[symbol]),
            "pooled": shared_models.get(None),
        }
        scope = next(
            (name for name, model in model_by_scope.items() if model is not None), None
        )
        if scope and is_scorable(latest_row):
            (growth,) = predict(model_by_scope[scope], [latest_row])
            yield {
                "symbol": symbol,
                "period": latest_row["period"],
                "sector": sector_by_symbol[symbol],
                "model_scope": scope,
                "current_eps": latest_row["current_eps"],
                "predicted_growth": growth,
                "forecast_eps": latest_row["current_eps"] * (1 + growth),
            }


def sector_scorecard(data_dir: str) -> Iterator[dict]:
    rows_by_sector = defaultdict(list, {"(all)": []})
    sector_by_symbol = load_sectors(data_dir)
    for row in evaluate_forecasts(data_dir):
        rows_by_sector[sector_by_symbol[row["symbol"]]].append(row)
        rows_by_sector["(all)"].append(row)
    for sector, rows in rows_by_sector.items():
        evaluated_count = sum(row["verdict"] != "INSUFFICIENT_DATA" for row in rows)
        beat_count = sum(row["verdict"] == "BEATS" for row in rows)
        result = {
            "sector": sector,
            "symbols": len(rows),
            "evaluated": evaluated_count,
            "beats": beat_count,
        }
        result["beat_share"] = beat_count / evaluated_count if evaluated_count else None
        for metric in ("mape_lr", "mape_naive"):
            non_null_values = [row[metric] for row in rows if row[metric] is not None]
            result[f"median_{metric}"] = (
                np.median(non_null_values) if non_null_values else None
            )
        yield result


def stream_score_forecasts(data_dir: str) -> Iterator[dict]:
    stored_series = feature_series(data_dir)
    series_with_staged = feature_series(
        data_dir, features_sql.FEATURES_WITH_STAGED_ROWS
    )
    for symbol, history in load_histories(data_dir).items():
        model, rows = fit(split(history)[0]), series_with_staged[symbol]
        stored_periods = {row["period"] for row in stored_series[symbol]}
        for row, actual in zip(
            rows, [*(next_row["current_eps"] for next_row in rows[1:]), None]
        ):
            if row["period"] not in stored_periods and is_scorable(row):
                (growth,) = predict(model, [row])
                forecast = row["current_eps"] * (1 + growth)
                yield {
                    "symbol": symbol,
                    "period": row["period"],
                    "current_eps": row["current_eps"],
                    "predicted_growth": growth,
                    "forecast_eps": forecast,
                    "actual_eps": actual,
                    "residual": None if actual is None else actual - forecast,
                }


def compute_peer_vectors(data_dir: str) -> dict[str, np.ndarray]:
    medians = {
        symbol: np.median(build_feature_matrix(rows), axis=0)
        for symbol, rows in load_histories(data_dir).items()
    }
    values = np.array(list(medians.values()))
    scale = np.where(values.std(axis=0) < 1e-9, np.inf, values.std(axis=0))
    return {
        symbol: (vector - values.mean(axis=0)) / scale
        for symbol, vector in medians.items()
    }
