SELECT * FROM keyed
