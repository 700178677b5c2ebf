SELECT * FROM zscored
