"""Constants shared by the operators."""

# Forward return horizons in trading rows, stored as ret_{h}d on the panel.
FORWARD_HORIZONS = (5, 20, 60, 65, 180, 250, 260)

# Period frequencies of the rebalancing calendars.
FREQS = ("week", "month", "quarter")

# Annualisation factor per period frequency.
PERIODS_PER_YEAR = {"week": 52, "month": 12, "quarter": 4}

# Turnover is reported per month: weekly x4, monthly x1, quarterly /3.
TURNOVER_TO_MONTHLY = {"week": 4.0, "month": 1.0, "quarter": 1.0 / 3.0}

# Prediction horizon in days -> calendar frequency of the samples.
HORIZON_FREQ = {5: "week", 20: "month", 60: "quarter"}

# EWMA decay of the squared-return variance estimate.
EWMA_DECAY = 0.95

# Default split between in-sample and test years.
IN_SAMPLE_YEARS = (2019, 2023)
FIRST_TEST_YEAR = 2024

# Chart geometry per window size: (image height, image width, price panel height, volume panel height).
CHART_GEOMETRY = {
    5: (32, 15, 25, 6),
    20: (64, 60, 51, 12),
    60: (96, 180, 76, 19),
}

# Stock characteristics supplied with the monthly characteristic table.
CHARACTERISTICS = (
    "mom", "str", "lag_weekly_return", "trend", "beta", "volatility", "high_52w",
    "bid_ask", "dollar_volume", "zero_trade", "price_delay", "size", "illiquidity",
)

# Stored signal columns: cnn{ws}d{pw}p, a ws-day image predicting a pw-day return.
SIGNAL_MODELS = tuple(f"cnn{ws}d{pw}p" for ws in (5, 20, 60) for pw in (5, 20, 60))

# Series channels of a 6 x N sample.
SERIES_CHANNELS = ("open", "high", "low", "close", "ma", "vol")
