"""Jobs and reports: each builds one lazy DataFrame plan (writing stored
tables where the job keeps them) from the tables in a source folder."""
