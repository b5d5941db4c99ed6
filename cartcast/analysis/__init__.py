"""Analysis jobs for data quality audits, feature monitoring, model evaluation and additional recommendations."""
