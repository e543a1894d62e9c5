"""Training-data preparation: operators that clean, judge, score, mix and pack text corpora."""
