SELECT * FROM cost
