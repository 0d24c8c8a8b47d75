"""Forecasting, classification and curve-fitting jobs."""

from droughtmart.plans.learning.jobs import (
    cluster_station_climates,
    detect_sensor_faults,
    fill_et0_gaps,
    fit_et0_model,
    forecast_temperature,
    homogenise_station_means,
    predict_quality_grade,
    predict_urgent,
    risk_outlook,
    seasonal_temperature_anomalies,
)

__all__ = [
    "cluster_station_climates",
    "detect_sensor_faults",
    "fill_et0_gaps",
    "fit_et0_model",
    "forecast_temperature",
    "homogenise_station_means",
    "predict_quality_grade",
    "predict_urgent",
    "risk_outlook",
    "seasonal_temperature_anomalies",
]
