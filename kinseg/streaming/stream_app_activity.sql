-- uses: app_activity_features
SELECT * FROM app_activity_features
