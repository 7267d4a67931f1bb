-- The proposed centers of every scope, era and period.
SELECT * RENAME (time_period AS period) FROM dispatch_centers
