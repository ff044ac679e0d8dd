SELECT * FROM dim_distributions
