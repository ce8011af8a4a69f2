SELECT DISTINCT family, level, level AS place FROM observations
