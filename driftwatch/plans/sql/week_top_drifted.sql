-- The three highest-PSI features of each week (ties in feature order), ranked 1 to 3.
SELECT week, rank, feature, psi FROM ({week_feature_report}) WHERE rank <= 3
