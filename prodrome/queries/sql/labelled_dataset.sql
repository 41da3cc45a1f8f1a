-- uses: patient_labels, patient_vectors
SELECT * FROM patient_labels JOIN patient_vectors USING (patient_id)
