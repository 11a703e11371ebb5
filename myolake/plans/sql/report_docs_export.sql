WITH {imported_docs}
SELECT * FROM imported
