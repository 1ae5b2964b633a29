SELECT * FROM econ
