"""Models trained on fan events: clicks, watch time, churn, segments and recommendations."""
