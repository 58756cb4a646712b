"""Models trained on valid records: imputation, risk scoring, record linkage and check suggestions.

Records whose number ends in 0 or 5 are held out of training and also scored, so that accuracy can
be evaluated directly from each result.
"""
