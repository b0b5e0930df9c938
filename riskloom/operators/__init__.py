"""Generic DataFrame operators: rollups, encoders, profiles, folds and ROC AUC."""
