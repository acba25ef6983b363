"""Models fitted to the programme's data: imputation, forecasting, clustering and scoring."""
