"""DataFrame-to-DataFrame operators: cleaning, features, ranking, scoring, clustering, labels, reports."""
