SELECT * FROM clean_distribution_centers
