"""End-to-end churn audits and the daily client watchlist."""
