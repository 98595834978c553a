SELECT point, threshold, true_positives + false_positives AS flagged, true_positives,
    if(point = 0, 1, true_positives / flagged) AS "precision", tpr AS recall
FROM $roc_curve
